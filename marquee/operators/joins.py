"""Joins of a large fact table with a keyed dimension, guarded against size and skew.

Two risks dominate when a ratings-sized table meets a per-user or per-movie table:

- broadcasting a side whose size was never checked, which fails or thrashes once it grows;
- a hot key (a shared guest account, a blockbuster movie) that sends a third of all rows to
  one shuffle partition.

``join_dimension`` broadcasts the dimension only after counting it against a byte budget.
Beyond the budget it shuffles both sides, and spreads the rows of hot keys over several
salt buckets while copying only those keys' dimension rows to every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32
DEFAULT_HOT_SHARE = 0.01


def fits_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_bytes / row_bytes`` rows (one counting pass)."""
    return df.count() <= max(1, max_bytes // max(1, row_bytes))


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE,
             sample_fraction: float = 0.01, seed: int = 7) -> list:
    """Keys that hold at least ``share`` of the rows of ``df``, estimated from a sample.

    The sample only decides which keys get salted; a missed or extra key changes the plan,
    never the result. At most ``1 / share`` keys can qualify, so what reaches the driver is
    bounded.
    """
    sample = df.select(key).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.where(F.col("n") >= share * total).collect()
    return [r[0] for r in rows]


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                   row_bytes: int = 64, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                   hot: Sequence | None = None, salt_buckets: int = DEFAULT_SALT_BUCKETS,
                   dim_rows: int | None = None, fact_is_costly: bool = False,
                   keys_from: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``fact_key == dim_key`` (``dim_key`` unique in ``dim``).

    ``how`` is ``inner`` or ``left``. The result has the columns of both sides. On a
    streaming ``fact`` hot keys cannot be sampled up front; pass ``hot`` to salt known ones.
    ``dim_rows`` is a known upper bound on the rows of ``dim``; with it the size check does
    not run ``dim`` (useful when ``dim`` is expensive to compute). ``fact_is_costly`` marks
    a ``fact`` that is expensive to recompute: on the shuffle path it is checkpointed first,
    so that sampling it for hot keys and joining it read it once. Where ``fact`` is itself a join
    of a plain table, pass that as ``keys_from``: it is sampled instead, so the join runs once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    small = (dim_rows * row_bytes <= max_broadcast_bytes if dim_rows is not None
             else fits_broadcast(dim, row_bytes, max_broadcast_bytes))
    if small:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], how)
    if hot is not None:
        keys = list(hot)
    elif fact.isStreaming:
        keys = []
    else:
        if fact_is_costly:
            fact = fact.checkpoint(eager=True)
        keys = hot_keys(fact if keys_from is None else keys_from, fact_key)
    if not keys:
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    is_hot_fact = F.col(fact_key).isin(keys)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot_fact, F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets))).otherwise(0))
    buckets = F.when(F.col(dim_key).isin(keys), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
        F.array(F.lit(0)))
    salted_dim = dim.select("*", F.explode(buckets).alias("_salt_d"))
    cond = (salted_fact[fact_key] == salted_dim[dim_key]) & (salted_fact["_salt"] == salted_dim["_salt_d"])
    return salted_fact.join(salted_dim, cond, how).drop("_salt", "_salt_d")
