"""Generic building blocks: newest row per key, skew-safe ranking, null-safe left joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from convene.session import work_path
from convene.sources.tables import write_and_read

# Number of hash buckets a group is cut into before it is ranked, so that a
# group holding a large share of all rows is sorted by many tasks, not one.
RANK_BUCKETS = 64

# Number of spreads for rows whose join key is null. Such rows never match, but
# hash partitioning would send all of them to one task.
NULL_KEY_SPREAD = 256


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (e.g. newest first).

    Planned as a window with a group limit, so each map task keeps only its
    best row per key before the shuffle and a hot key does not move all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equating ``cols`` of two frames, with null equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def spread_rank(
    df: DataFrame,
    group_cols: list[str],
    id_col: str,
    seed: int,
    rank_col: str = "rank",
    size_col: str = "group_size",
    buckets: int = RANK_BUCKETS,
) -> DataFrame:
    """Number the rows of each group 1..m in a seeded pseudo-random, repeatable order.

    The order is (bucket, hash, id) where bucket and hash derive from ``seed`` and
    ``id_col``. Each group is split into hash buckets, buckets are counted, each
    bucket's offset within its group is a running sum over at most ``buckets``
    counts, and rows are numbered within their bucket. No task sorts more than
    about 1/``buckets`` of a group. Null group values form their own group.
    Adds ``rank_col`` and the group size ``size_col``.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = (
        df.withColumn("_h", h)
        .withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_b").orderBy("_h", id_col)))
    )
    counts = df.withColumn("_b", F.pmod(h, F.lit(buckets))).groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*group_cols).orderBy("_b")
    offsets = (
        counts.withColumn("_off", F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn(size_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
        .select(*group_cols, "_b", F.coalesce("_off", F.lit(0)).alias("_off"), size_col)
    )
    cond = null_safe_on(ranked, offsets, group_cols) & (ranked["_b"] == offsets["_b"])
    joined = ranked.join(offsets, cond, "inner")
    keep = [ranked[c] for c in df.columns]
    return joined.select(*keep, (offsets["_off"] + ranked["_r"]).cast("long").alias(rank_col), offsets[size_col])


def left_join_unique(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]) -> DataFrame:
    """Left join to a ``right`` holding at most one row per key; a null key never matches.

    Left rows with a null key are spread over many partitions by a salt, so a
    large share of null keys does not land in one task. The salt hashes the
    row's content together with the id of the task that holds it, so exact
    copies spread too, and a retried task computes the same salts. The right
    side gets salt 0, which every non-null left key also carries. The output
    keeps every left row exactly once plus the right side's non-key columns.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in left_keys])
    hashable = [F.col(f.name) for f in left.schema.fields if not isinstance(f.dataType, MapType)]
    spread = F.pmod(F.xxhash64(*hashable, F.spark_partition_id()), F.lit(NULL_KEY_SPREAD))
    salted = left.withColumn("_salt", F.when(any_null, spread).otherwise(F.lit(0).cast("long")))
    r = right.withColumn("_salt", F.lit(0).cast("long"))
    cond = reduce(lambda a, b: a & b, [salted[lk] == r[rk] for lk, rk in zip(left_keys, right_keys)])
    cond = cond & (salted["_salt"] == r["_salt"])
    extra = [r[c] for c in right.columns if c not in right_keys]
    return salted.join(r, cond, "left").select(*[salted[c] for c in left.columns], *extra)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and return the written table.

    It is computed once. Later steps plan against the written copy: the plan does not
    grow with the number of rounds, a lost executor recomputes from the last written
    round only, Spark knows the copy's size, and no cached data is left behind.
    """
    return write_and_read(df.sparkSession, df, work_path(df.sparkSession, "step"))
