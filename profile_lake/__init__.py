"""profile_lake: turn a SQL warehouse's encoded query-profile logs into tables.

Encoded profile log lines are decoded on the executors into records of who
ran which statement, when and with what outcome; load jobs append them to
partitioned Parquet, delimited text or JDBC tables in batch or as a stream,
and reports aggregate them. Everything is a Spark DataFrame transformation.
"""

__version__ = "0.1.0"
