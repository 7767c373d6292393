"""An incremental cricket data mart on Apache Spark.

Sources are loaded into raw tables, new rows are captured, scoresheet names are resolved to
people, and mart tables, reports and live feeds are built from the result.
"""

__version__ = "0.1.0"
