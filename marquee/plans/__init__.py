"""Whole jobs: each takes ``(spark, tables_dir)``, reads the tables it needs and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``stored_ratings.parquet`` and so on; see
``sources.tables``). The functions compose readers, operators and models and never collect
results; the caller decides whether to show, write or count them.
"""
