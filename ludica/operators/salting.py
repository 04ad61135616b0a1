"""Joins whose rows pile up on a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def salted_join(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Joins `rows` with `per_key` (one row per key) on `key`, splitting each key's rows into groups.

    A hash of `spread_by` picks the group, and `per_key` is repeated once per group. Adaptive execution cannot
    split such a join itself when `per_key` is an aggregate that is already partitioned by the key.

    Both sides are shuffled: size estimates leave out the repetition, so a `per_key` that is just small enough
    to broadcast would reach the driver and every executor many times larger.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated.hint("merge"), [key, "_salt"], how).drop("_salt")
