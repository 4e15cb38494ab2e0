"""marquee: ratings analytics and recommendations on Apache Spark.

The package loads and validates movie ratings and catalogues (from Parquet tables, raw CSV
lines, files or message topics), reports on movie popularity and user activity, trains and
stores collaborative-filtering factor models, answers top-k recommendation requests and scores
events as they arrive. Everything is a DataFrame transformation, so the same functions serve
batch jobs and Structured Streaming queries.

Layout:

- ``schemas``: column layouts and named defaults.
- ``sources``: table readers, raw line and file readers, topic readers and the ratings store.
- ``functions``: column expressions (record rules, encoders, the seeded split, dot products).
- ``operators``: DataFrame -> DataFrame building blocks (reports, joins, top-k, scoring).
- ``models``: factor models, ALS training presets and versioned model storage.
- ``plans``: whole jobs of ``(spark, tables_dir)`` that read the tables and return a result.
- ``streaming``: ingestion, scoring and running aggregates as Structured Streaming queries.
"""

__version__ = "0.1.0"
