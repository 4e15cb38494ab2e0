"""Finding credentials in documents.

Fixed patterns find the usual kinds. Other long tokens may be credentials or not; how many owners
and documents have the same one tells them apart. A live credential is known to its owner alone and
stands in few places, while examples from manuals, test keys and version hashes are copied widely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, a cheap test for texts that may hold one, pattern, and group with the secret.
PATTERNS = (
    ("assign", r"(?i:[psta](?:assword|asswd|ecret|oken|pi_?key))",
     r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
     r"([A-Za-z0-9+/_.=-]+)", 2),
    ("access", r"AKIA[A-Z0-9]{12}", r"AKIA[A-Z0-9]{12,}", 0),
    ("hex", r"[0-9a-f]{32}", r"[0-9a-f]{32,}", 0),
    ("token", r"[A-Za-z0-9_-]{20}", r"[A-Za-z0-9_-]{20,}", 0),
    ("base64", r"[A-Za-z0-9+/]{38}", r"(?<![\w+/.%-])[A-Za-z0-9+/]{38,}+={0,2}(?![\w+/%-]|\.\w)", 0),
)
FIXED_KINDS = ("assign", "access", "hex")
# These kinds are runs of at least 20 letters, digits, _ + / and -. Most texts have no such run, which one
# search tells: it counts characters only from where a run starts.
RUN_KINDS = ("hex", "token", "base64")
LONG_RUN = r"(?<![\w+/-])[\w+/-]{20}"
SHORTEST_SECRET = 8
# A credential in more different documents than this is an example, even if one owner has them all.
MOST_DOCUMENTS = 10
MATCH = "struct<rank:int,number:int,gap:int,length:int,counts:boolean,hash:string>"


def is_live(secret: Column) -> Column:
    """Whether a secret's ``owners`` and ``documents`` are as few as those of a live credential."""
    return (secret["owners"] == 1) & (secret["documents"] <= MOST_DOCUMENTS)


def if_any(text: Column, hint: str, found: Column) -> Column:
    """The matches ``found``, which are only searched for if the text has a match of ``hint``."""
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(f"array<{MATCH}>"))


def matches(text: Column, rank: int) -> Column:
    """The matches of one pattern from left to right, each with its length and the gap before it.

    Only matches that ``counts`` marks are secrets; they are kept as hashes.
    """
    kind, hint, pattern, group = PATTERNS[rank]
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def described(m: Column, number: Column) -> Column:
        secret = F.regexp_extract(m["match"], pattern, group) if group else m["match"]
        counts = F.char_length(secret) >= SHORTEST_SECRET
        if kind == "token":
            counts = m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]")
        if kind == "base64":  # without + / = it is a token
            counts = ((F.char_length(m["match"]) >= 40) & m["match"].rlike("[+/=]") & m["match"].rlike("[0-9]")
                      & m["match"].rlike("[A-Z]") & m["match"].rlike("[a-z]"))
        return F.struct(F.lit(rank).alias("rank"), number.alias("number"), m["gap"].alias("gap"),
                        F.char_length(m["match"]).alias("length"), counts.alias("counts"),
                        F.sha2(secret, 256).alias("hash")).cast(MATCH)

    found = F.transform(F.filter(pieces, lambda m: m["match"].isNotNull()), described)
    return if_any(text, hint, found)


def all_matches(text: Column) -> Column:
    """The matches of all patterns, one pattern after the other."""
    found = {kind: matches(text, rank) for rank, (kind, *_) in enumerate(PATTERNS)}
    runs = F.concat(*[found.pop(kind) for kind in RUN_KINDS])
    return F.concat(*found.values(), if_any(text, LONG_RUN, runs))


def without_overlaps(spans: DataFrame, kind: str, taken: Column) -> DataFrame:
    """``spans`` without those of one kind that overlap a ``taken`` one of their document.

    Of the taken spans that start earlier the one reaching furthest decides, and of the others the next.
    """
    earlier, later = (Window.partitionBy("row").orderBy(order) for order in (F.asc("start"), F.desc("start")))
    overlaps = ((F.max(F.when(taken, F.col("end"))).over(earlier) > F.col("start"))
                | (F.min(F.when(taken, F.col("start"))).over(later) < F.col("end")))
    return spans.withColumn("overlaps", F.coalesce((F.col("kind") == kind) & overlaps, F.lit(False))).where(
        "NOT overlaps").drop("overlaps")


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id",
                 owner: str = "source") -> DataFrame:
    """A row per document with its ``key`` and ``secrets``, sorted by start and kind.

    Each secret has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``owners`` and
    ``documents`` (how many have the same secret; exact copies of a text count once). Kinds ``assign``,
    ``access`` and ``hex`` follow fixed patterns and are always listed. Kind ``token`` is any other run of 20 or more letters,
    digits, ``_`` and ``-`` with both a letter and a digit. Kind ``base64`` is a run of 40 or more
    characters with ``+``, ``/`` or ``=``, a digit, and letters of both cases; tokens inside it are parts
    of it. These two kinds are listed if only one owner has them, in ``MOST_DOCUMENTS`` documents at most.

    Null texts have no secrets, a null owner counts as one of its own, and repeated rows come out
    repeated. Only hashes of secrets are shuffled or stored.
    """
    found = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                         F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
             .select("row", "key", "owner", F.xxhash64("text").alias("copy"),
                     all_matches(F.col("text")).alias("matches")))
    # The row numbers are read from what is written here, so they can't change later.
    marked = found.checkpoint()

    # Where a match ends is the sum of all gaps and lengths up to it.
    so_far = Window.partitionBy("row", "rank").orderBy("number")
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS])
    spans = (marked.select("row", "owner", "copy", F.inline("matches"))
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")).where("counts")
             .select("row", "owner", "copy", (F.col("end") - F.col("length")).alias("start"), "rank",
                     kinds[F.col("rank")].alias("kind"), "end", "hash"))
    fixed = F.col("kind").isin(*FIXED_KINDS)
    spans = without_overlaps(spans, "base64", fixed)
    spans = without_overlaps(spans, "token", fixed | (F.col("kind") == "base64")).checkpoint()

    # Each document sends a secret once, however often it has it.
    usage = (spans.select("owner", "copy", "hash").distinct()
             .groupBy("hash").agg(F.count_distinct("owner").alias("owners"),
                                  F.count_distinct("copy").alias("documents")))
    listed = (spans.join(usage, "hash")
              .where(fixed | is_live(F.struct("owners", "documents")))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "rank", "kind", "end", "owners", "documents"))).alias("secrets")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,owners:bigint,"
                          "documents:bigint>>")
    return (marked.join(listed, "row", "left")
            .select(F.col("key").alias(key), F.coalesce("secrets", none).alias("secrets")))
