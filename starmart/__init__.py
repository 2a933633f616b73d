"""Retail sales warehouse on Spark.

Flat pet-shop sales records are loaded into a typed staging table, modelled as a
star schema (seven dimensions and one fact), summarised into six report marts
and queried by ranking, trend and distribution reports.  Every step is a
DataFrame transformation, so Catalyst plans the scans, joins and aggregations
and the same code runs on a laptop or a cluster.

Layout:

* ``functions``  scalar column expressions (date keys, exact averages, CSV fields)
* ``operators``  general DataFrame operators (deduplication, dense keys, top-k, checks)
* ``sources``    table readers, CSV drop parsing, JDBC and Parquet sinks
* ``plans``      the warehouse jobs: star builders, marts, reports, analytics, refreshes
* ``streaming``  Structured Streaming ingestion and the live monthly summary
"""

__version__ = "0.1.0"
