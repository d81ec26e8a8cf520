"""Benchmark decontamination: find verbatim benchmark passages in documents with suffix arrays.

Spark deals the documents out. Each task cuts its share into shards of whole texts and
builds a suffix array over each shard's words; every suffix of every benchmark item is
then looked up in it by binary search. That gives all places where a passage occurs, and
following an item's suffixes in step with the document gives the longest verbatim match.
No document leaves its task, so nothing is shuffled and a passage that a third of all
documents contain costs no more than any other.

The array leaves out places that no passage can match: those followed by a word that no
benchmark item contains before the shortest passage would end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.text import ALNUM, LOWER, Block, find_words, text_blocks, unused_name, with_results, word_hashes
from convene.operators.common import materialize
from convene.session import table_path

#: Words of a passage that must match; an item of fewer words matches as a whole.
WINDOW = 13
#: A document is contaminated if at least one in so many of its words is part of a match.
SHARE = 20
#: Characters of benchmark items that one pass over the documents searches for; they take about 200 MB.
PASS_CHARS = 3_000_000

_KIND = (
    "n_words long, n_hit long, items array<string>, hits array<int>, "
    "longest_match long, longest_at long, longest_item string"
)


class Passages:
    """The suffixes of some benchmark items, each cut to ``window`` words, ready to be looked up."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window = window
        block = next(text_blocks(iter([pa.record_batch({"text": [t for _, t in items]})]), size=1 << 40))
        words = find_words(LOWER[block.data], block.bounds, ALNUM)
        self.vocabulary, numbers = np.unique(word_hashes(LOWER[block.data], words), return_inverse=True)
        numbers = np.r_[numbers + 1, np.zeros(window, np.int64)]
        sizes = np.minimum(words.per_text, window)
        per_item = np.where(sizes > 0, words.per_text - sizes + 1, 0)
        item = np.repeat(np.arange(len(items), dtype=np.int32), per_item)
        step = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        rows = numbers.astype(np.uint32)[(words.first[item] + step)[:, None] + np.arange(window)]
        rows[np.arange(window) >= sizes[item][:, None]] = 0
        self.low, one, which = np.unique(_sort_keys(rows), return_index=True, return_inverse=True)
        rows = rows[one]
        self.sizes = (rows > 0).sum(axis=1)
        self.shortest = int(self.sizes.min(initial=window))
        self.high = _sort_keys(np.where(np.arange(window) < self.sizes[:, None], rows, np.uint32(len(self.vocabulary) + 1)))
        # Where each row occurs: items and steps in the order of rows, and where each row's part begins.
        order = np.argsort(which.ravel(), kind="stable")
        self.ids = [i for i, _ in items]
        self.item, self.step = item[order], step[order].astype(np.int32)
        self.first = np.r_[0, np.cumsum(np.bincount(which.ravel(), minlength=len(self.low)))]

    def places(self, row: int) -> Iterator[tuple[str, int]]:
        """The items that contain the passage ``row``, and the word of each at which it begins."""
        for at in range(self.first[row], self.first[row + 1]):
            yield self.ids[self.item[at]], int(self.step[at])

    def find(self, data: np.ndarray, words, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
        """(place, row) for all places among the shard's words at which the passage ``row`` begins."""
        if not len(self.low):
            return
        hashes = word_hashes(data, words)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        numbers = np.r_[np.where(self.vocabulary[at] == hashes, at + 1, 0), np.zeros(self.window, np.int64)]
        strange = np.r_[0, np.cumsum(numbers == 0)]
        places = np.arange(len(hashes))
        left = np.repeat(words.first[1:], lengths) - places
        places = places[(left >= self.shortest) & (strange[places + self.shortest] == strange[places])]
        rows = numbers[places[:, None] + np.arange(self.window)]
        rows[np.arange(self.window) >= left[places][:, None]] = 0
        keys = _sort_keys(rows)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = places[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        for row in np.flatnonzero(first < last).tolist():
            for place in suffixes[first[row] : last[row]].tolist():
                yield place, row


def _sort_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _search(passages: Passages, block: Block, before: str) -> dict[str, pa.Array]:
    data = LOWER[block.data]
    words = find_words(data, block.bounds, ALNUM)
    lengths = words.per_text
    found: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for place, row in passages.find(data, words, lengths):
        found[int(np.searchsorted(words.first, place, "right")) - 1].append((place, row))
    earlier = block.rows.column(before).to_pylist() if before in block.rows.schema.names else [None] * len(block)
    out = []
    for text, (n, old) in enumerate(zip(lengths.tolist(), earlier, strict=True)):
        old = old or {"hits": [], "items": [], "longest_match": 0, "longest_at": None, "longest_item": None}
        hit, items = set(old["hits"]), set(old["items"])
        longest = (old["longest_match"], old["longest_at"], old["longest_item"])
        running: dict[tuple[str, int], tuple[int, int]] = {}
        for place, row in sorted(found.get(text, ())):
            at, size = place - int(words.first[text]), int(passages.sizes[row])
            hit.update(range(at, at + size))
            for item, j in passages.places(row):
                items.add(item)
                begun, last = running.get((item, at - j), (at, at - 1))
                begun = begun if last >= at - 1 else at
                running[item, at - j] = begun, at
                if at - begun + size > longest[0]:
                    longest = (at - begun + size, begun, item)
        out.append((n, len(hit), sorted(items), sorted(hit), *longest))
    columns = list(zip(*out, strict=True))
    types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    names = [part.split()[0] for part in _KIND.split(", ")]
    return {n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)}


def _passes(benchmark: DataFrame, item_id: str, column: str, chars: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in lots of about ``chars`` characters, so that each lot can go to all tasks."""
    lot: list[tuple[str, str]] = []
    size = 0
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(column).isNotNull())
    for item, text in items.select(F.col(item_id).cast("string"), column).toLocalIterator():
        lot.append((item, text))
        size += len(text)
        if size >= chars:
            yield lot
            lot, size = [], 0
    if lot or not size:
        yield lot


def passage_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    result: str = "found",
    item_id: str = "item_id",
    column: str = "text",
    window: int = WINDOW,
    pass_chars: int = PASS_CHARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to every document, as the struct ``result``, what it shares word for word with the benchmark.

    Words are runs of ASCII letters and digits, in any case, and non-ASCII characters.
    A passage is ``window`` words of an item in a row, or the whole item if it is shorter.
    ``n_words`` counts the document's words, ``n_hit`` those inside any passage found, and
    ``hits`` lists their places; ``items`` has the ids, as sorted strings, of the items
    with passages in it. ``longest_match`` is the most words in a row shared with one item
    (``longest_item``), from word ``longest_at`` on.

    A benchmark of more than ``pass_chars`` characters is searched for in several passes,
    each written before the next. A null or empty text has no words and no matches; items
    without id or text are left out; repeated documents and items are judged alike.
    """
    kept = docs.columns if keep is None else keep
    lots = _passes(benchmark, item_id, column, pass_chars)
    lot = next(lots)
    before = ""
    while True:
        following = next(lots, None)
        passages = docs.sparkSession.sparkContext.broadcast(Passages(lot, window) if lot else Passages([("", "")], window))
        name = unused_name(docs, "so_far") if following else result
        columns = [c for c in docs.columns if c != before] if following else kept
        docs = _one_pass(docs, name, passages, before, column, columns)
        if following is None:
            return docs
        docs, lot, before = materialize(docs), following, name


def _one_pass(docs: DataFrame, name: str, passages, before: str, column: str, keep: list[str]) -> DataFrame:
    needs = (before,) if before else ()
    return with_results(docs, name, _KIND, lambda b: _search(passages.value, b, before), column, keep, needs)


def is_contaminated(result: str = "found", share: int = SHARE):
    """Whether at least one in ``share`` of the document's words is part of a benchmark passage."""
    hit, words = F.col(f"{result}.n_hit"), F.col(f"{result}.n_words")
    return (hit > 0) & (share * hit >= words)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``documents``, how much of it repeats items of ``benchmark``.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` and the longest
    match. ``items_sha256`` is the hash of the items' ids, sorted as strings and joined by commas.
    """
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = passage_matches(docs, spark.read.parquet(table_path(folder, "benchmark")), keep=["doc_id"])
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "found.longest_match",
        "found.longest_at",
        "found.longest_item",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    name = unused_name(docs, "found")
    return passage_matches(docs, benchmark, name).where(~is_contaminated(name)).drop(name)
