"""Packing documents into training sequences with minimum bin slack.

Documents are tokenised where they are read and cut into pieces of a full sequence each and one
remainder. Only the number of remainders of each length goes to the driver: at most one number
for each length, however many documents there are. There, a subset-sum dynamic program over
bitsets picks, for the longest remainder left, the lengths that fill its sequence closest to capacity, and
uses that pattern as often as the counts allow. Spark then numbers the pieces of each length
and looks up the place that the patterns give to each number.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convene.llm.text import SPACED, byte_hashes, text_blocks
from convene.operators.common import materialize
from convene.session import table_path

#: Tokens in a sequence.
CAPACITY = 1024
#: Id that ends every document.
END = 0
#: Pieces numbered by one task at most, about.
NUMBERED = 100_000

_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
# Bytes of words in ASCII and Latin-1 letters; the two left out stand for signs among the letters.
_PLAIN = _LETTER | np.isin(np.arange(256), [0xC3, *range(0x80, 0xC0)]) & ~np.isin(np.arange(256), [0x97, 0xB7])
# First bytes of visible characters: neither white space nor one that a wider white space begins with.
_VISIBLE = SPACED & ~np.isin(np.arange(256), [*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3])
_MARKS = np.isin(np.arange(256), list(b",."))
_REMEMBERED = 1_000_000


def cut_places(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places at which texts can be cut without changing any token of a byte-level vocabulary.

    These are the starts of texts, a single space or line break between visible characters, the character
    after such a line break, and a comma or full stop after an ASCII letter.
    """
    cut = np.zeros(len(data) + 1, bool)
    visible = _VISIBLE[data]
    between = np.zeros(len(data), bool)
    between[1:-1] = SPACED[data[:-2]] & visible[2:]
    breaks = np.flatnonzero(between & (data == 0x0A))
    cut[:-1] = between & (data == 0x20)
    cut[breaks] = cut[breaks + 1] = True
    cut[1:-1] |= _MARKS[data[1:]] & _LETTER[data[:-1]]
    cut[bounds] = True
    return np.flatnonzero(cut)


class WordTokens:
    """Token ids of texts, with those of earlier words remembered. ``path`` is a ``tokenizers`` JSON file.

    Texts are cut where no token can span the cut, and all pieces of a block are looked up at once. The
    tokenizer takes letters in a row as one unit, so only the vocabulary's merges apply to a new word of letters;
    ``tiktoken`` merges a whole list of them at once. Other new pieces go through the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = _byte_merges(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(1, np.uint64)
        self.begins = np.zeros(1, np.int64)
        self.sizes = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end among them."""
        if self.merges is None:
            texts = [data[a:b].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            found = [f.ids for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        if len(self.hashes) > _REMEMBERED:
            self._forget()
        cuts = cut_places(data, bounds)
        each = byte_hashes(data, cuts[:-1], cuts[1:])
        hashes, example, which = np.unique(each, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        missing = self.hashes[at] != hashes
        if missing.any():
            self._learn(hashes[missing], data, cuts[example[missing]], cuts[example[missing] + 1])
            at = np.searchsorted(self.hashes, hashes)
        at = at[which]
        sizes = self.sizes[at]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.begins[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, bounds)]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        odd = np.r_[0, np.cumsum(~_PLAIN[data])]
        lettered = starts + (data[starts] == 0x20)
        plain = (odd[ends] == odd[lettered]) & (lettered < ends)
        whole = data.tobytes()
        words = [whole[a:b] for a, b in zip(starts[plain].tolist(), ends[plain].tolist(), strict=True)]
        merged = self.merges.encode_to_numpy(b"\n".join([*words, b""]).decode()).astype(np.uint32)
        breaks = merged == self.merges.encode_ordinary("\n")[0]
        stops = np.flatnonzero(breaks) - np.arange(len(words))
        others = [whole[a:b].decode() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist(), strict=True)]
        found = [f.ids for f in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.zeros(len(hashes), np.int64)
        sizes[plain] = np.diff(stops, prepend=0)
        sizes[~plain] = [len(ids) for ids in found]
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        begins = np.empty(len(hashes), np.int64)
        begins[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, merged[~breaks], np.array([i for ids in found for i in ids], np.uint32)])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.begins = np.insert(self.begins, place, begins)
        self.sizes = np.insert(self.sizes, place, sizes)


def _byte_merges(path: str):
    """A ``tiktoken`` encoding that applies the file's merges to whole lines; None if it isn't a plain byte-level BPE."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, steps = spec["model"], spec["pre_tokenizer"] or {}
    vocabulary = model.get("vocab", {})
    merged = [vocabulary[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model.get("merges", [])]
    regular = steps.get("type") == "ByteLevel" and steps.get("use_regex") and not steps.get("add_prefix_space")
    if spec["normalizer"] or not regular or merged != sorted(merged) or model.get("ignore_merges"):
        return None
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    added = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("lines", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this worker process, which keeps what it remembers from one task to the next."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut each document after every ``capacity`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` for each piece, and the ids
    themselves if ``with_ids``. Every document ends with id 0; a null or empty text has only that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokens = word_tokens(tokenizer)
        for block in text_blocks(batches, size=1 << 20):
            ids, bounds = tokens.encode(block.data, block.bounds)
            counts = np.diff(bounds) + 1
            ended = np.insert(ids, bounds[1:], END).astype("<u4")
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(block)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(counts[doc] - start, capacity)
            begin = (np.cumsum(counts) - counts)[doc] + start
            spans = [ended[a : a + n] for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
            columns = [block.rows.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length)]
            columns += [pa.array([zlib.crc32(s) for s in spans], pa.int64()), pa.array(counts[doc])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(spans, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(run, columns + ", ids array<int>" * with_ids)


def fill_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns that use up all pieces: how often each is used, and how many pieces of each length it takes.

    Each pattern takes the longest piece left and the others that leave the least slack. It is used
    until one of its lengths runs short, so their number is bounded by ``capacity``, not by the pieces.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n > 0}
    patterns = []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        reached, steps = 1, []
        for length, n in left.items():
            n = min(n - (length == longest), room // length)
            if n <= 0:
                continue
            steps.append((length, reached))
            once = 1
            while n > 0:
                once = min(once, n)
                reached |= reached << (once * length)
                n -= once
                once *= 2
            reached &= (2 << room) - 1
            if reached >> room & 1:
                break
        total = reached.bit_length() - 1
        taken = {longest: 1}
        for length, before in reversed(steps):
            while not before >> total & 1:
                taken[length] = taken.get(length, 0) + 1
                total -= length
        times = min(left[length] // n for length, n in taken.items())
        patterns.append((times, taken))
        for length, n in taken.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return patterns


def _places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For every length in a pattern: from which number to which it serves, how many a sequence takes, and where."""
    served: dict[int, int] = {}
    sequence, rows = 0, []
    for times, taken in patterns:
        offset = 0
        for length, n in taken.items():
            begin = served.get(length, 0)
            served[length] = begin + n * times
            rows.append((length, begin, served[length], n, sequence, offset))
            offset += n * length
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every token of ``docs(doc_id, text)`` in a sequence of at most ``capacity`` tokens.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and their ``offset`` in the sequence, which has no
    gaps. Sequences are to be filled up to ``capacity``. Repeated documents are packed each time.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, capacity, with_ids))
    lots = max(1, math.ceil(pieces.count() / NUMBERED))
    pieces = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(lots)))
    sizes = materialize(pieces.groupBy("length", "lot").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "lot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "lot").orderBy("doc_id", "start", "ids_crc32")
    numbered = (
        pieces.withColumn("number", F.row_number().over(within) - 1)
        .join(sizes, ["length", "lot"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    kind = "length long, begin long, end long, each long, sequence long, at long"
    places = F.broadcast(spark.createDataFrame(_places(fill_sequences(counts, capacity)), kind))
    step = F.col("number") - F.col("begin")
    served = (numbered["number"] >= places["begin"]) & (numbered["number"] < places["end"])
    return numbered.join(places, (numbered["length"] == places["length"]) & served).select(
        *[numbered[c] for c in pieces.columns if c != "lot"],
        (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("at") + step % F.col("each") * numbered["length"]).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents of ``documents`` packed into sequences of 1024 tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(table_path(folder, "documents")), path)
