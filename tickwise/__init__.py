"""tickwise: market tick ingestion, analytics and monitoring on Apache Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), composed jobs
over a folder of tables (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
