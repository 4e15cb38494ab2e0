"""From raw documents to a training corpus in five stages.

Each stage takes the documents that the one before it kept, applies its decisions and returns
documents with the same columns; the last one adds their places in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, lines, mixing, quality, simhash
from marquee.llm.columns import quoted, rows_where
from marquee.session import work_dir


def columns_of(docs: DataFrame) -> list[str]:
    return [quoted(c) for c in docs.columns]


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return rows_where(quality.assess(docs), F.col("kept")).select(columns_of(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of lines that occurred earlier; ``n_chars`` follows the text."""
    return (lines.remove_repeated_lines(docs)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(columns_of(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    marked = decontamination.mark_contaminated(docs, benchmark)
    return rows_where(marked, ~F.col("contaminated")).select(columns_of(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in an order that mixes their sources."""
    return mixing.mix_sources(docs)


STAGES = [("quality rules", drop_poor_documents), ("line dedup", drop_repeated_lines),
          ("near duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("source mix", mix)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
