"""Spark-native analytics for HTTP access logs.

The package turns raw or zipped access-log lines into typed request tables and
daily summaries, and answers traffic questions over them.  Every public
operator is a lazy DataFrame-to-DataFrame function; operators never collect,
create a session or change session settings.

Subpackages:

* ``functions`` - column expressions: the log-line grammar, time parsing,
  static-file test, weekday names.
* ``sources``   - scans (text, zip archives, Parquet and other formats) and sinks.
* ``operators`` - parsing, filtering, aggregation, ranking, sessions and
  data-quality jobs over DataFrames.
* ``plans``     - end-to-end batch jobs (layers, report, incremental ingest,
  upserts) and the catalogue of named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest and summaries.
"""

__all__ = ["schemas"]
