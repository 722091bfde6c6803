"""skycast: daily weather-series analytics and forecasting on Spark.

Operators are plain functions from DataFrame to DataFrame. They run over many
stations at once: every window is partitioned by the station key, every
aggregate is a grouped Spark aggregate, and models are fitted on the pooled rows
of all stations.

Layout:
    skycast.tables       loading the raw tables and the deduplicated daily table
    skycast.functions    column-level helpers (calendar, labels, rounding)
    skycast.operators    windows, aggregates, rankings, joins, checks, models,
                         recursive forecasting
    skycast.sources      CSV ingest and sinks, versioned tables, upserts
    skycast.streaming    Structured Streaming jobs
    skycast.plans        ready-made jobs that read a folder of tables
"""

__version__ = "0.1.0"
