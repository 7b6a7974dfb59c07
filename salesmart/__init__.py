"""salesmart: a retail sales warehouse built from Spark DataFrame operations.

Raw landing tables (countries, cities, categories, products, customers,
employees, sales records) are staged into clean views, joined into three
dimensions and one wide sales fact, checked by declared data tests and
summarised by reports. Every step is a function from DataFrames to a
DataFrame, so Catalyst sees one plan per job and the same code runs on a
laptop or a cluster.

Subpackages:

* ``functions``  column expressions (title case, revenue, names, periods)
* ``sources``    reading and writing tables and CSV landing folders
* ``operators``  staging, marts, data checks, reports and analytics
* ``plans``      runnable jobs that read a raw-table folder
* ``streaming``  Structured Streaming ingestion and incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
