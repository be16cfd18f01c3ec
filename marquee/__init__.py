"""marquee: Spark-native ETL and analytics for nested movie catalog data.

The package turns landed REST responses into a typed raw movie table, cleans
that table into a flat 22-column catalog, and computes box-office metrics,
leaderboards, searches, group summaries and chart datasets as DataFrames.

Subpackages:

* ``sources``   - table readers with declared schemas, Parquet sink and scan,
  and the live HTTP fetcher that lands responses.
* ``functions`` - reusable column expressions (pipe-joined names, date text
  parsing, JSON validation rules).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs (ETL, ingest, reports) and named catalog queries.
* ``streaming`` - Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
