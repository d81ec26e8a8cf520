"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

Equal fingerprints are merged first, so copies cost nothing further. Two fingerprints that
differ in at most d bits agree on one of d + 1 pieces of their bits. So each fingerprint joins one group for
every piece, and all pairs to be found meet in some group. A group shares only as many bits of its piece as
leave a few thousand fingerprints in it; where more than that are alike, it shares the whole piece.

Each group is indexed: fingerprints sorted by Gray rank lie next to similar
ones, runs of them form nodes that store the bits all members share, and runs of nodes form
upper nodes in the same way. A search compares with the shared bits first, adds up the
differences on the way down, and drops a whole node once they exceed the limit.
Groups return links to one member each, not pairs, and the links' components are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.text import Block, unused_name, with_results
from convene.operators.common import materialize
from convene.operators.graph import connected_components
from convene.session import table_path

#: Words of a shingle.
SHINGLE = 3
#: Most bits in which two fingerprints may differ to be linked.
MAX_BITS = 2
#: Fingerprints in a group, about.
GROUP = 2048
#: Members of a node in the index.
FANOUT = 16

_SEED = 42
_EVERY_8TH = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are separated by white space, A-Z are lower-cased, and repeated shingles count
    each time. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    begins = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], _SEED) for a, b in zip(begins, ends[size - 1 :].tolist(), strict=True)]
    return _majority(np.array(hashes, np.uint64))


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes. Counts eight bits at a time in the bytes of one integer."""
    if len(hashes) < 8:
        counts = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    else:
        starts = np.arange(0, len(hashes), 255)
        counts = np.empty(64, np.int64)
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EVERY_8TH, starts)
            counts[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(block: Block, shingle: int) -> dict[str, pa.Array]:
    data = block.data.tobytes()
    bounds = block.bounds.tolist()
    prints = np.array(
        [fingerprint(data[a:b], shingle) for a, b in zip(bounds, bounds[1:], strict=False)], np.uint64
    )
    return {"bits": pa.array(prints.view(np.int64))}


class GrayIndex:
    """Distinct fingerprints in Gray order under nodes that hold their members' shared bits."""

    def __init__(self, prints: np.ndarray, fanout: int = FANOUT) -> None:
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.prints = prints[np.argsort(rank)]
        self.fanout = fanout
        masks, values = [np.full(len(prints), ~np.uint64(0))], [self.prints]
        while len(masks[-1]) > fanout:
            starts = np.arange(0, len(masks[-1]), fanout)
            ones = np.bitwise_and.reduceat(masks[-1] & values[-1], starts)
            zeros = np.bitwise_and.reduceat(masks[-1] & ~values[-1], starts)
            above = ones | zeros
            # What the upper node compares, its members need not compare again.
            masks[-1] = masks[-1] & ~np.repeat(above, fanout)[: len(masks[-1])]
            masks.append(above)
            values.append(ones)
        self.levels = list(zip(masks, values, strict=True))[::-1]

    def pairs(self, max_bits: int, lot: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of all pairs of fingerprints that differ in at most ``max_bits`` bits, in lots."""
        for begin in range(0, len(self.prints), lot):
            own = np.arange(begin, min(begin + lot, len(self.prints)))
            top = len(self.levels[0][0])
            query, node = np.repeat(own, top), np.tile(np.arange(top), len(own))
            apart = np.zeros(len(query), np.int64)
            for depth, (masks, values) in enumerate(self.levels):
                if depth:
                    query, apart = np.repeat(query, self.fanout), np.repeat(apart, self.fanout)
                    node = (node[:, None] * self.fanout + np.arange(self.fanout)).ravel()
                    real = node < len(masks)
                    query, apart, node = query[real], apart[real], node[real]
                apart = apart + np.bitwise_count((self.prints[query] ^ values[node]) & masks[node])
                near = apart <= max_bits
                query, apart, node = query[near], apart[near], node[near]
            later = node > query
            yield query[later], node[later]


def group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (a, b) that connect the fingerprints of one group as all its near pairs would."""
    index = GrayIndex(prints)
    root = np.arange(len(prints))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for a, b in index.pairs(max_bits):
        different = root[a] != root[b]
        for x, y in zip(a[different].tolist(), b[different].tolist(), strict=True):
            x, y = find(x), find(y)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((x, y))
    signed = index.prints.view(np.int64)
    return [(int(signed[x]), int(signed[y])) for x, y in links]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _groups(prints: DataFrame, max_bits: int, size: int) -> DataFrame:
    """Fingerprints that may be near each other: ``members``, lists of about ``size`` that share bits of one piece."""
    shared = math.ceil(math.log2(max(1.0, prints.count() / size)))
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    pieces = []
    for number, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        some = min(high, low + shared)
        pieces.append(
            F.struct(
                F.lit(number).alias("piece"),
                F.col("bits").bitwiseAND(F.lit(_signed((1 << some) - (1 << low)))).alias("some"),
                F.col("bits").bitwiseAND(F.lit(_signed((1 << high) - (1 << low)))).alias("whole"),
            )
        )
    rows = prints.select("bits", F.inline(F.array(*pieces)))
    crowded = rows.groupBy("piece", "some").count().where(F.col("count") > 4 * size)
    rows = rows.join(crowded, ["piece", "some"], "left")
    own = F.when(F.col("count").isNotNull(), F.col("whole")).alias("own")
    groups = rows.groupBy("piece", "some", own).agg(F.collect_list("bits").alias("members"))
    return groups.where(F.size("members") > 1).select("members")


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, size: int = GROUP) -> DataFrame:
    """Links (a, b) whose components are those of all pairs in ``prints(bits)`` up to ``max_bits`` bits apart."""
    groups = _groups(prints, max_bits, size)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            links = {x for m in frame["members"] for x in group_links(np.asarray(m, np.int64).view(np.uint64), max_bits)}
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", column: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, bits, component_id``.

    Fingerprints link if they differ in at most ``max_bits`` bits, and documents are in one
    group if links lead from one to the other, over any number of steps. ``component_id`` is the smallest
    id in the group. Null and empty texts have fingerprint 0 and link like any other;
    repeated rows each return their group.
    """
    prints = with_results(docs, "print", "bits long", lambda b: _fingerprints(b, shingle), column, [doc_id])
    prints = materialize(prints.select(doc_id, "print.bits"))
    distinct = materialize(prints.groupBy("bits").agg(F.min(doc_id).alias("least")))
    linked = connected_components(near_fingerprints(distinct.select("bits"), max_bits))
    groups = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(least, "component").select("bits", "component_id"), "bits").select(
        doc_id, "bits", "component_id"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document of ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Documents without an id cannot be told apart and are kept, as are repeated rows of the one kept.
    """
    name = unused_name(docs, "kept_id")
    kept = near_duplicates(docs.where(F.col("doc_id").isNotNull())).where(F.col("doc_id") == F.col("component_id"))
    kept = kept.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, docs["doc_id"] == kept[name], "left_semi").unionByName(docs.where(F.col("doc_id").isNull()))
