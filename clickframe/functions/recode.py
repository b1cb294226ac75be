"""Table-driven recoding of raw category text to integer codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.schema import CODE_COLUMNS

# Up to so many rules are inlined into the plan as literal maps; larger tables are joined.
INLINED_RULES = 1_000


def code_maps(rules: DataFrame) -> dict[str, dict[str, int]]:
    """Collect a ``(field, raw_value, code)`` lookup table into one dict per field."""
    rows = rules.select("field", "raw_value", "code").collect()
    maps: dict[str, dict[str, int]] = {}
    for field, raw, code in rows:
        if field is None or raw is None or code is None:
            continue
        known = maps.setdefault(field, {})
        if known.get(raw, code) != code:
            raise ValueError(f"recode table maps {field}={raw!r} to two codes")
        known[raw] = int(code)
    return maps


def recode(col: Column | str, mapping: Mapping[str, int]) -> Column:
    """Exact, case-sensitive and untrimmed lookup; null or unmatched text gives null."""
    if isinstance(col, str):
        col = F.col(col)
    if not mapping:
        return F.lit(None).cast("int")
    pairs = []
    for raw, code in sorted(mapping.items()):
        pairs += [F.lit(raw), F.lit(int(code))]
    return F.try_element_at(F.create_map(*pairs), col).cast("int")


def add_codes(df: DataFrame, maps: Mapping[str, Mapping[str, int]],
              columns: Mapping[str, str] = CODE_COLUMNS) -> DataFrame:
    """Add one code column per raw column, e.g. ``browserid`` -> ``browser_code``."""
    return df.withColumns({out: recode(raw, maps.get(raw, {})) for raw, out in columns.items()})


def check_rules(rules: DataFrame) -> None:
    """Raise an error if a raw value has two codes."""
    two = rules.dropna(subset=["field", "raw_value", "code"]).groupBy("field", "raw_value").agg(F.count_distinct("code").alias("n"))
    if clash := two.where("n > 1").first():
        raise ValueError(f"recode table maps {clash['field']}={clash['raw_value']!r} to two codes")


def join_codes(df: DataFrame, rules: DataFrame, columns: Mapping[str, str] = CODE_COLUMNS) -> DataFrame:
    """Add one code column per raw column by joining a rules table of any size, checked by :func:`check_rules`."""
    known = rules.dropna(subset=["field", "raw_value", "code"]).groupBy("field", "raw_value").agg(F.min("code").alias("code"))
    for raw, out in columns.items():
        field = known.where(F.col("field") == raw).select(F.col("raw_value").alias(f"_{raw}"), F.col("code").alias(out))
        df = df.join(field, df[raw] == field[f"_{raw}"], "left").drop(f"_{raw}")
    return df


def with_codes(df: DataFrame, rules: DataFrame, columns: Mapping[str, str] = CODE_COLUMNS) -> DataFrame:
    """Add one code column per raw column: from literal maps if the rules are few, else by joins."""
    if rules.limit(INLINED_RULES + 1).count() > INLINED_RULES:
        check_rules(rules)
        return join_codes(df, rules, columns)
    return add_codes(df, code_maps(rules), columns)
