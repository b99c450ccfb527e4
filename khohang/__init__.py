"""khohang: a Spark-native multi-tenant retail warehouse.

Landed CSV/Excel exports of retail chains (tenants) are cleansed, staged,
loaded into a star schema with slowly changing dimensions, and summarised into
tenant-scoped marts, views, dashboard queries and data-quality checks. Every
step is a function from DataFrames to DataFrames, so the whole load is one lazy
Spark plan that Catalyst optimises and the cluster executes.

Sub-packages:

- ``functions``: native column expressions (text, numbers, dates, vocabularies).
- ``sources``: readers for landed feeds, delimited files and workbooks.
- ``operators``: reusable relational building blocks (ordered dedup, SCD,
  surrogate keys, interval lookups, partition publishing).
- ``plans``: the warehouse jobs (prepare, dimensions, facts, marts, views,
  dashboards, quality checks, control tables, end-to-end load).
- ``streaming``: restartable file-stream loads of the facts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
