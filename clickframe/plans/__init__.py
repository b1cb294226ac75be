"""Jobs over the impression tables.  Each job is a function ``(spark, data_dir) -> DataFrame``.

Where a job's result can be stated in plain SQL, the module beside it carries that SQL
as a constant named ``<JOB>_SQL``; the tests compare the job against it in DuckDB.
"""
