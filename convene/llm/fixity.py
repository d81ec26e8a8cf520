"""Fixity audit of archive replicas with Merkle trees.

Each replica holds the same archive files, each a row of records at byte offsets. Records are
hashed where they are read. The hashes of all records that begin in one range of offsets make a node's hash,
those of adjoining ranges make the next node's, and so on up to one root for each file. Replicas with equal
roots are equal. Below unequal roots only the branches that differ are followed, so little
more than the damaged records is ever compared, however large the files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.operators.common import materialize

#: Bits of an offset within a lowest range: 64 KB.
RANGE_BITS = 16
#: Bits of a range's number within the range above: 16 ranges.
BRANCH_BITS = 4
#: Levels below the root; ranges of the highest one span 64 GB.
LEVELS = 6


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The trees of all files in all replicas, from the records' own hashes up to the roots.

    ``records`` has ``replica, archive, offset, record``. Each level has ``replica, archive, node, hash``: the
    first one with offsets as nodes, the last one with node 0 only. Every level is written before the next.
    """
    own = F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash")
    place = F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("node")
    hashed = records.select("replica", F.coalesce("archive", F.lit("")).alias("archive"), place, own)
    levels = [materialize(hashed)]
    for level in range(LEVELS + 1):
        bits = RANGE_BITS if level == 0 else BRANCH_BITS
        above = F.shiftright("node", bits) if level < LEVELS else F.lit(0).cast("long")
        parts = F.sort_array(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["node"], p["hash"])), ",")
        nodes = levels[-1].groupBy("replica", "archive", above.alias("above")).agg(F.sha2(joined, 256).alias("hash"))
        levels.append(materialize(nodes.withColumnRenamed("above", "node")))
    return levels


def _unequal(nodes: DataFrame, replicas: int) -> DataFrame:
    """Nodes whose hash is missing from a replica or not the same in all."""
    same = (F.count(F.lit(1)) == replicas) & (F.min("hash") == F.max("hash"))
    return nodes.groupBy("archive", "node").agg(same.alias("same")).where(~F.col("same")).drop("same")


def damaged_records(records: DataFrame) -> DataFrame:
    """Records that are not the same in all replicas of ``records(replica, archive, offset, record)``.

    Returns for each ``archive, offset``: ``hashes``, a map from replica to the record's SHA-256,
    ``missing_from``, the replicas without a record there, and ``odd_ones``, the replicas that
    disagree with the hash most replicas have. ``odd_ones`` is null if no hash has a majority.

    A null record counts as content of its own, a null archive as '' and a null offset as -1. If a replica
    repeats a record, the others must repeat it too; the map then shows one of them. Rows with a null replica are ignored.
    """
    records = records.where(F.col("replica").isNotNull())
    *lower, roots = merkle_levels(records)
    names = sorted(r["replica"] for r in roots.select("replica").distinct().collect())
    differing = _unequal(roots, len(names))
    for depth, nodes in enumerate(reversed(lower)):
        bits = BRANCH_BITS if depth < LEVELS else RANGE_BITS
        above = F.shiftright("node", bits) if depth else F.lit(0).cast("long")
        parents = differing.withColumnRenamed("node", "above")
        inside = nodes.withColumn("above", above).join(parents, ["archive", "above"], "left_semi").drop("above")
        if depth < LEVELS:
            differing = materialize(_unequal(inside, len(names)))
    every = F.array(*[F.lit(n) for n in names])
    copies = inside.groupBy("archive", F.col("node").alias("offset"), "replica").agg(
        F.min("hash").alias("hash"), F.count(F.lit(1)).alias("times"), F.max("hash").alias("other")
    )
    found = copies.groupBy("archive", "offset").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("replica", "hash")))).alias("hashes"),
        F.mode("hash").alias("usual"),
        (
            (F.count(F.lit(1)) == len(names))
            & (F.min("hash") == F.max("other"))
            & (F.min("times") == F.max("times"))
        ).alias("same"),
    )
    votes = F.size(F.map_filter("hashes", lambda _, h: h == F.col("usual")))
    odd = F.map_keys(F.map_filter("hashes", lambda _, h: h != F.col("usual")))
    return found.where(~F.col("same")).select(
        "archive",
        "offset",
        "hashes",
        F.array_except(every, F.map_keys("hashes")).alias("missing_from"),
        F.when(2 * votes > len(names), odd).alias("odd_ones"),
    )
