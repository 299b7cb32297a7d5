"""Named queries: functions ``(spark, data_dir) -> DataFrame`` that run one job on a folder of input tables.

If a job persists output, its query writes to a new folder under ``spark.checkpoint.dir`` and returns the persisted
data. To set the output location or other parameters, call the job directly. Queries that can be expressed in SQL
have a DuckDB reference implementation in ``sql/<name>.sql``.
"""
