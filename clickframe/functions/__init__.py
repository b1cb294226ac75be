"""Column-level functions: recodes, time parts, labels and fold numbers.

All are built from native Spark expressions, so they stay inside whole-stage codegen.
"""

from clickframe.functions.recode import add_codes, code_maps, recode, with_codes
from clickframe.functions.time_parts import add_time_parts, time_parts
from clickframe.functions.labels import hash_fold, positive_label

__all__ = [
    "add_codes", "code_maps", "recode", "with_codes", "add_time_parts", "time_parts", "hash_fold", "positive_label",
]
