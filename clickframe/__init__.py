"""clickframe: ad-impression profiling, cleaning, feature encoding and click models on Spark.

Every operator takes and returns Spark DataFrames (or Columns); anything learned from
data is a ``pyspark.ml`` stage, so fitted state travels with the model.
"""

__version__ = "0.1.0"
