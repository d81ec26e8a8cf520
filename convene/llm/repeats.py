"""Removal of passages that an earlier text has word for word, by seed and extend.

Of all runs of ``SEED`` words, each window of ``WINDOW`` words marks the one with the smallest hash, its
anchor. Equal windows mark equal anchors, so texts that share a passage meet at its anchors, of which
there are about one for every eight words. An anchor is extended both ways over the windows that marked it.

Joining on the anchor alone would pair up every two texts that share a passage. Instead, only the
earliest place of each anchor with its extension is kept, which Spark adds up before it shuffles. Where an
anchor was met with several extensions, repeats end within them; there, and only there, the
earliest place of each single window is looked up too. Each text then learns which of its
places are the earliest, and drops the words of all other windows. Neighbouring windows
join up, so what is dropped are the maximal repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.text import Block, Words, find_words, span_hashes, unused_name, with_results, word_hashes
from convene.operators.common import materialize
from convene.session import table_path

#: Words in a row that make a repeat.
WINDOW = 20
#: Words in a seed. The others of a window give a power of two of places for its seed.
SEED = 5

_OTHER_BASE = 0xC2B2AE3D27D4EB4F


@dataclass
class Anchors:
    """The anchors of a block of texts, each with the windows that marked it."""

    words: Words
    keys: np.ndarray
    seeds: np.ndarray
    extended: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The first window of each anchor, counted in words from the start of its text."""
        return self.first - self.words.first[self.text]

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the ``chosen`` anchors, as word numbers, and the anchor of each."""
        counts = self.last[chosen] - self.first[chosen] + 1
        anchor = np.repeat(chosen, counts)
        return self.first[anchor] + np.arange(len(anchor)) - np.repeat(np.cumsum(counts) - counts, counts), anchor


def find_anchors(block: Block) -> Anchors:
    """The anchors of all texts in a block; texts shorter than a window have none."""
    words = find_words(block.data, block.bounds)
    keys = word_hashes(block.data, words)
    lengths = words.per_text
    count = len(words) - WINDOW + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return Anchors(words, keys, none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    begins = np.arange(len(words) - SEED + 1)
    seeds = span_hashes(keys, begins, begins + SEED)
    smallest, reach = begins, 1
    while reach < WINDOW - SEED + 1:
        left, right = smallest[:-reach], smallest[reach:]
        smallest = np.where(seeds[right] < seeds[left], right, left)
        reach *= 2
    whole = np.flatnonzero(np.repeat(words.first[1:], lengths)[:count] - np.arange(count) >= WINDOW)
    marked = smallest[whole]
    new = np.flatnonzero(np.r_[True, marked[1:] != marked[:-1]][: len(marked)])
    first, last = whole[new], whole[np.r_[new[1:], len(whole)] - 1] if len(new) else new
    anchor = marked[new]
    extended = span_hashes(keys, first, last + WINDOW, _OTHER_BASE) + (anchor - first).astype(np.uint64)
    text = np.searchsorted(words.first, first, "right") - 1
    return Anchors(words, keys, seeds[anchor], extended, first, last, text)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _lists(values: pa.Array, text: np.ndarray, count: int) -> pa.Array:
    """``values``, in the order of their texts, as one list for each text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(count + 1)), pa.int32()), values)


def _all_anchors(block: Block) -> dict[str, pa.Array]:
    found = find_anchors(block)
    parts = [_signed(found.seeds), _signed(found.extended), pa.array(found.starts, pa.int32())]
    return {"anchors": _lists(pa.StructArray.from_arrays(parts, ["seed", "extended", "start"]), found.text, len(block))}


def _known(block: Block, column: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The numbers listed for each text in ``column``, as (word number in the block, the number's lowest bit)."""
    lists = block.rows.column(column)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return (values >> 1) + np.repeat(words.first[:-1], sizes), (values & 1).astype(bool)


def _disputed_windows(block: Block) -> dict[str, pa.Array]:
    """The windows of anchors that are the earliest with their extension, but not the only one."""
    found = find_anchors(block)
    places, disputed = _known(block, "earliest", found.words)
    chosen = np.flatnonzero(np.isin(found.first, places[disputed]))
    windows, anchor = found.windows(chosen)
    hashes = span_hashes(found.keys, windows, windows + WINDOW)
    text = found.text[anchor]
    parts = [_signed(found.seeds[anchor]), _signed(hashes), pa.array(windows - found.words.first[text], pa.int32())]
    return {"windows": _lists(pa.StructArray.from_arrays(parts, ["seed", "window", "start"]), text, len(block))}


def _kept(block: Block, earliest: str, first_windows: str) -> dict[str, pa.Array]:
    """Each text without the words of windows that occur earlier."""
    found = find_anchors(block)
    places, disputed = _known(block, earliest, found.words)
    unnamed = block.rows.column("doc_id").is_null().to_numpy(zero_copy_only=False)
    settled = np.isin(found.first, places[~disputed]) | unnamed[found.text]
    windows, _ = found.windows(np.flatnonzero(~settled))
    repeated = windows[~np.isin(windows, _known(block, first_windows, found.words)[0])]
    change = np.zeros(len(found.words) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + WINDOW, -1)
    keep = np.cumsum(change[:-1]) == 0
    removed = found.words.per_text - np.diff(np.r_[0, np.cumsum(keep)][found.words.first])
    data, bounds, first = block.data.tobytes(), block.bounds.tolist(), found.words.first.tolist()
    texts = []
    for i, some in enumerate((removed > 0).tolist()):
        words = data[bounds[i] : bounds[i + 1]].split()
        if some:
            words = [words[j] for j in np.flatnonzero(keep[first[i] : first[i + 1]]).tolist()]
        texts.append(b" ".join(words).decode())
    return {"n_words": pa.array(found.words.per_text), "n_removed": pa.array(removed), "kept": pa.array(texts, pa.string())}


def without_repeats(docs: DataFrame, result: str = "found", keep: list[str] | None = None) -> DataFrame:
    """Find in each text of ``docs(doc_id, text)`` the words that repeat a passage of an earlier text.

    A word is removed if a window of ``WINDOW`` words around it also starts at an earlier place: in a
    document with a smaller id, or earlier in the same one. Words are separated by white space and compared as
    they are. Windows are judged on the texts as given, not on what is left of them.

    Adds the struct ``result`` with ``n_words``, ``n_removed`` and ``kept``, the kept words joined by
    single spaces. Null and empty texts have no words. Rows with the same id count as one document. Rows with a null id
    are returned with all words kept, and don't count as earlier texts.
    """
    kept = docs.columns if keep is None else keep
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    anchors = with_results(
        texts, "found", "anchors array<struct<seed: long, extended: long, start: int>>", _all_anchors, keep=["doc_id"]
    )
    place = F.min(F.struct("doc_id", "start")).alias("place")
    earliest = anchors.select("doc_id", F.inline("found.anchors")).groupBy("seed", "extended").agg(place)
    several = earliest.groupBy("seed").agg((F.count(F.lit(1)) > 1).alias("disputed")).where("disputed")
    known = materialize(
        earliest.join(several, "seed", "left")
        .select("place.doc_id", (2 * F.col("place.start") + F.when(F.col("disputed"), 1).otherwise(0)).alias("at"))
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("earliest"))
    )
    disputed = with_results(
        texts.join(known.where(F.exists("earliest", lambda x: x % 2 == 1)), "doc_id"),
        "found",
        "windows array<struct<seed: long, window: long, start: int>>",
        _disputed_windows,
        keep=["doc_id"],
        needs=("earliest",),
    )
    firsts = (
        disputed.select("doc_id", F.inline("found.windows"))
        .groupBy("seed", "window")
        .agg(place)
        .groupBy("place.doc_id")
        .agg(F.collect_list(2 * F.col("place.start")).alias("first_windows"))
    )
    lists = [unused_name(docs, "earliest"), unused_name(docs, "first_windows")]
    joined = docs.join(known.join(firsts, "doc_id", "left").toDF("doc_id", *lists), "doc_id", "left")
    kind = "n_words long, n_removed long, kept string"
    return with_results(joined, result, kind, lambda b: _kept(b, *lists), keep=kept, needs=("doc_id", *lists))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of ``documents``, how many words it has, how many repeat an earlier passage, and a hash of the rest."""
    found = without_repeats(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", "found.n_words", "found.n_removed", F.sha2("found.kept", 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, with their columns as they were.

    A text that loses words has single spaces between the others, and ``n_chars``, if there is such a
    column, is its new length. Documents that lose all their words are left out.
    """
    name = unused_name(docs, "found")
    found = without_repeats(docs, name).where(F.col(f"{name}.n_removed") < F.greatest(F.col(f"{name}.n_words"), F.lit(1)))
    cut = F.col(f"{name}.n_removed") > 0
    changed = {"text": F.when(cut, F.col(f"{name}.kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        size = F.length(f"{name}.kept").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(cut, size).otherwise(F.col("n_chars"))
    return found.withColumns(changed).select(*docs.columns)
