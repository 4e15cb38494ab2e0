"""The corpus operators on whole tables, with production parameters.

Each function takes a Spark session and the folder with the tables, one Parquet dataset each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (credentials, decontamination, licenses, lines, mixing, quality, search,
                         simhash, token_files, tokens, urls)
from marquee.session import work_dir

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that mixes their sources, small ones lifted."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, probability of being good, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.assess(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled, and by which rule.

    A page shows the document whose number ends its path, so quality and toxicity labels of the
    documents label the addresses.
    """
    table = _table(spark, folder, "pages").select("page_id", "url")
    shown = F.regexp_extract(urls.path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    labels = _table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    labelled = (table.select("url", shown.try_cast("long").alias("doc_id"))
                .join(labels, "doc_id").select("url", "unwanted"))
    return urls.judge_urls(table, URL_RULES, labelled).select(
        "page_id", "host", "path", "rule", "verdict", "learned_rule")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, for the tokenizer in the folder TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, file).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of lines that occurred earlier."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_contaminated(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document gives notice of."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", "licenses")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    found = credentials.find_secrets(_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*credentials.FIXED_KINDS))

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", credentials.is_live)).cast("long").alias("n_live"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in compact files: each one's place, size and checksum in them.

    The tokenizer is the one in the folder TOKENIZER_DIR; id 2 ends a document.
    """
    path = f"{work_dir(spark, 'token_files')}/ids"
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), path, file, end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    work = work_dir(spark, "search")
    search.write_index(_table(spark, folder, "documents"), f"{work}/index")
    found = search.search(spark, f"{work}/index", _table(spark, folder, "benchmark"), f"{work}/lists")
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
