"""Deciding which web addresses to crawl.

Fixed rules for hosts and paths come first. Addresses that no rule fits are judged by association
rules: combinations of address tokens that go with unwanted pages in labelled examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import packed, unpacked
from marquee.llm.words import ascii_lower


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")),
                                        r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fixed_rule(url_host: Column, url_path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host and the beginning of a path, as in ``example.com/en/``. It fits the host and all
    its subdomains.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = (((url_host == name) | url_host.endswith("." + name))
                & url_path.startswith(slash + start))
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def tokens(url: Column) -> Column:
    """The different words of host and path, without numbers."""
    parts = F.split(F.concat(host(url), F.lit("/"), ascii_lower(path(url))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda t: t.rlike(r"\p{L}")))


def joined_sets(sets: Column, size: int) -> Column:
    """All sets of ``size + 1`` tokens from two of the given sorted ones that differ in the last token alone."""
    def with_next(first: Column) -> Column:
        fitting = F.filter(sets, lambda s: (s[size - 1] > first[size - 1])
                           & (F.slice(s, 1, size - 1) == F.slice(first, 1, size - 1)))
        return F.transform(fitting, lambda s: F.array_append(first, s[size - 1]))
    return F.flatten(F.transform(sets, with_next))


def mine_rules(labelled: DataFrame, support: float, examples: int,
               confidence: float) -> DataFrame:
    """Token combinations that go with unwanted addresses, as rows (``tokens``, ``confidence``).

    ``labelled`` has the columns ``url`` and ``unwanted``; an address counts once, however many rows it has. A
    rule's tokens occur together with the label in at least ``examples`` addresses and the share ``support``
    of all, and at least the share ``confidence`` of the addresses with these tokens are unwanted.

    All tokens of an address take part. Association rules are found by the number of their tokens. A combination
    grows only while it is no rule yet and each of its tokens leaves out some address: otherwise a smaller one
    judges every address as it does. So each combination that would be a rule holds all tokens of one returned,
    and long addresses that share all their words do not lead to every subset of these.
    """
    addresses = (labelled.where("unwanted IS NOT NULL").select("url", "unwanted").distinct()
                 .withColumn("token", tokens(F.col("url")))).checkpoint()
    total = addresses.count()
    least = max(1, examples, support * total)
    held = addresses.select("url", "unwanted", F.explode("token").alias("token")).select(
        "url", "unwanted", F.array("token").alias("tokens"))
    rules, smaller, size = [], None, 1
    while True:
        counted = held.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("unwanted").alias("bad")).where(
            F.col("bad") >= least)
        if smaller is not None:
            parts = F.transform("tokens", lambda t: F.array_remove("tokens", t))
            counted = (counted.select("*", F.explode(parts).alias("part")).join(smaller, "part")
                       .groupBy("tokens", "n", "bad").agg(F.count("*").alias("parts"), F.min("of").alias("of"))
                       .where((F.col("parts") == size) & (F.col("of") > F.col("n"))))
        counted = counted.select("tokens", "n", (F.col("bad") / F.col("n")).alias("confidence")).checkpoint()
        rules.append(counted.where(F.col("confidence") >= confidence).select("tokens", "confidence"))
        growing = counted.where((F.col("confidence") < confidence) & (F.col("n") < total))
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, rules)
        smaller = growing.select(F.col("tokens").alias("part"), F.col("n").alias("of"))
        sets = held.join(growing.select("tokens"), "tokens").groupBy("url", "unwanted").agg(
            F.collect_list("tokens").alias("sets")).where(F.size("sets") > size)
        held = sets.select("url", "unwanted", F.explode(joined_sets(F.col("sets"), size)).alias("tokens")).checkpoint()
        size += 1


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """For each different ``url`` that holds all tokens of a rule, the most confident such rule.

    Rules are found by an inverted index that lists each under the token that the fewest rules share.
    """
    use = rules.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
             .join(use, "token").groupBy("tokens", "confidence")
             .agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    held = addresses.select("url").distinct().withColumn("held", tokens(F.col("url")))
    best = F.struct((-F.col("confidence")).alias("order"), "tokens")
    return (held.select("url", "held", F.explode("held").alias("token")).join(index, "token")
            .where(F.size(F.array_except("tokens", "held")) == 0)
            .groupBy("url").agg(F.min(best)["tokens"].alias("tokens")))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, url: str = "url",
               support: float = 0.001, examples: int = 20, confidence: float = 0.7) -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule``, ``learned_rule`` and ``verdict``.

    ``rules`` maps rules as in ``example.com/en/`` to ``allow`` or ``block``; the longest that fits
    decides. Other addresses are blocked if they hold all tokens of a rule mined from
    ``labelled`` (``learned_rule``, its tokens joined by blanks), else allowed. An
    address that is null or has no ``://`` has an empty host and path and is allowed. The added columns
    replace input columns of the same names.
    """
    rows = packed(pages, url=F.col(url), host=host(F.col(url)), path=path(F.col(url)))
    ruled = rows.withColumn("rule", fixed_rule(F.col("host"), F.col("path"), rules))
    open_to_judge = ruled.where(F.col("rule").isNull() & (F.col("host") != ""))
    learned = matching_rules(open_to_judge, mine_rules(labelled, support, examples,
                                                       confidence))
    judged = (ruled.join(learned.withColumnRenamed("url", "of"),
                         (F.col("url") == F.col("of")) & F.col("rule").isNull(), "left"))
    fixed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        fixed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(fixed)
    return unpacked(judged, pages.columns, host=F.col("host"), path=F.col("path"),
                    rule=F.col("rule"), learned_rule=F.array_join("tokens", " "),
                    verdict=F.coalesce(fixed, F.when(F.col("tokens").isNotNull(), "block"),
                                       F.lit("allow")))
