"""Ready-made jobs: each takes a SparkSession and a folder of Parquet tables
(``<root>/<table>.parquet``) and returns the result DataFrame.

They compose the operators the way a scheduled job would: read only the
columns needed, build the daily table once per job, and save their outputs
under the session's shared checkpoint folder where a job has outputs.
"""
