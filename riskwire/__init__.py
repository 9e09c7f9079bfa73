"""riskwire: news sentiment, risk scoring and usage analytics on Apache Spark.

Every operator takes and returns DataFrames (or Columns) so that Catalyst plans
the work; the ``plans`` package holds end-to-end jobs that read a folder of
Parquet tables, and ``streaming`` keeps the same results current incrementally.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
