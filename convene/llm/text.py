"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts are handled in blocks of about this many bytes, so the arrays over a block stay
# small whatever Arrow's batch size is. A longer text is a block of its own.
BLOCK_BYTES = 1 << 20

SPACES = bytes([0x20, *range(0x09, 0x0E)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Bytes of words that white space separates.
SPACED = np.array([b not in SPACES for b in range(256)])
#: Bytes of words made of ASCII letters and digits (lower case) and all non-ASCII characters.
ALNUM = np.array([b > 0x7F or chr(b).isdigit() or 0x61 <= b <= 0x7A for b in range(256)])


@dataclass
class Block:
    """Some rows of a batch: the bytes of their texts and where each text begins and ends in them."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole texts; a null text reads as an empty one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            yield Block(
                batch.slice(first, last - first),
                data[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )
            first = last


@dataclass
class Words:
    """Words of a block: byte spans, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text's number, for each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = SPACED) -> Words:
    """Longest runs of bytes that ``in_word`` allows; a word never spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(starts, ends, np.searchsorted(starts, bounds))


_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    known = _POWERS.get(base, np.zeros(0, np.uint64))
    if len(known) < n:
        known = np.full(max(n, 2 * len(known), 1 << 16), base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


def span_hashes(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of the sequence ``keys[start:end]`` for every span; equal sequences hash alike."""
    inverse = pow(base, -1, 2**64)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * _powers(base, len(keys)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(inverse, len(keys) + 1)[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    return span_hashes(_BYTE_KEYS[data], starts, ends)


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word."""
    return byte_hashes(data, words.starts, words.ends)


def with_results(
    docs: DataFrame,
    result: str,
    kind: str,
    compute: Callable[[Block], dict[str, pa.Array]],
    column: str = "text",
    keep: list[str] | None = None,
    needs: tuple[str, ...] = (),
) -> DataFrame:
    """Add the struct column ``result`` of type ``kind``, which ``compute`` works out for each block of texts.

    Returns the columns ``keep`` (default: all) and the new one; ``needs`` names others that ``compute`` reads. Choose a name for it with
    ``unused_name``, so that no column of ``docs`` is in the way.
    """
    kept = docs.columns if keep is None else keep
    fields = [f for f in docs.schema.fields if f.name in kept]
    schema = StructType([*fields, StructField(result, StructType.fromDDL(kind))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, column):
            found = compute(block)
            values = pa.StructArray.from_arrays(list(found.values()), names=list(found))
            rows = block.rows.select([f.name for f in fields])
            yield pa.RecordBatch.from_arrays([*rows.columns, values], names=[*rows.schema.names, result])

    needed = docs.select(*{f"`{c}`": None for c in [*kept, column, *needs]})
    return needed.mapInArrow(run, schema)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``docs`` has no such column in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
