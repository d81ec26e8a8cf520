"""Languages by a convolutional network over bytes, trained in NumPy.

Texts are cut into windows of a fixed number of bytes. Filters of several widths run over
each window's byte embeddings, the strongest response of each filter feeds a softmax over the
languages, and a text's language is the one its windows agree on most. All windows of a batch
go through the network as one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.text import LOWER, Block, byte_hashes, mixed, with_results
from convene.session import table_path

#: About how many texts of each language the network is trained on, and windows of each of them.
SAMPLE = 300
SAMPLE_WINDOWS = 8
#: Bytes in a window.
WINDOW = 128
#: Language of texts without letters.
UNDETERMINED = "und"

_WIDTHS = (2, 3, 4)
_FILTERS = 16
_DIMENSIONS = 8
_WIDEST = max(_WIDTHS)


def windows(data: np.ndarray, bounds: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as rows of ``size`` bytes, the last one filled up with zeros, and each text's first row.

    ``_WIDEST - 1`` zero bytes more end each row, so that filters fit at its last byte. An empty text has one row.
    """
    lengths = np.diff(bounds)
    counts = np.maximum(1, -(-lengths // size))
    first = np.cumsum(counts) - counts
    rows = np.zeros((int(counts.sum()), size + _WIDEST - 1), np.uint8)
    within = np.arange(len(data)) - np.repeat(bounds[:-1], lengths)
    rows[np.repeat(first, lengths) + within // size, within % size] = LOWER[data]
    return rows, first


class ByteNetwork:
    """Byte embeddings, filters of several widths, max pooling and a softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        self.languages = languages
        count = _FILTERS * len(_WIDTHS)
        # A narrower filter is one of the widest width whose further weights stay zero.
        self.reach = np.repeat([np.arange(_WIDEST) < w for w in _WIDTHS], _FILTERS, axis=0).T[:, None, :]
        self.bytes = random.normal(0, 0.5, (256, _DIMENSIONS)).astype(np.float32)
        self.filters = (random.normal(0, 0.2, (_WIDEST, _DIMENSIONS, count)) * self.reach).astype(np.float32)
        self.weights = random.normal(0, 0.1, (count, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every row, and all responses."""
        embedded = self.bytes[rows]
        n, length = len(rows), rows.shape[1] - _WIDEST + 1
        patches = np.concatenate([embedded[:, k : k + length] for k in range(_WIDEST)], axis=2)
        flat = self.filters.reshape(_WIDEST * _DIMENSIONS, -1)
        responses = (patches.reshape(n * length, -1) @ flat).reshape(n, length, -1)
        return responses.max(axis=1), responses

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each language for each row."""
        return _softmax(np.maximum(self._pooled(rows)[0], 0) @ self.weights + self.bias)

    def fit(self, rows: np.ndarray, target: np.ndarray, rounds: int = 12, lot: int = 64, rate: float = 0.004) -> None:
        """Train all layers with Adam."""
        random = np.random.default_rng(1)
        parts = [self.bytes, self.filters, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(rows))
            for begin in range(0, len(order), lot):
                some = rows[order[begin : begin + lot]]
                pooled, responses = self._pooled(some)
                active = np.maximum(pooled, 0)
                off = _softmax(active @ self.weights + self.bias)
                off[np.arange(len(some)), target[order[begin : begin + lot]]] -= 1
                off /= len(some)
                back = (off @ self.weights.T) * (pooled > 0)
                # Only the place of its strongest response passes a filter's error on.
                at = responses.argmax(axis=1)[:, :, None] + np.arange(_WIDEST)
                seen = some[np.arange(len(some))[:, None, None], at]
                slope_filters = np.einsum("nf,nfkd->kdf", back, self.bytes[seen], optimize=True) * self.reach
                to_bytes = np.einsum("nf,kdf->nfkd", back, self.filters, optimize=True).reshape(-1, _DIMENSIONS)
                slope_bytes = np.stack([np.bincount(seen.ravel(), to_bytes[:, d], 256) for d in range(_DIMENSIONS)], 1)
                step += 1
                slopes = [slope_bytes, slope_filters, active.T @ off, off.sum(axis=0)]
                for part, (m, v), g in zip(parts, moments, slopes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, data: np.ndarray, bounds: np.ndarray, lot: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Each whole text's language, as a number, and the mean probability of its windows for it."""
        rows, first = windows(data, bounds)
        each = np.concatenate([self.probabilities(rows[i : i + lot]) for i in range(0, len(rows), lot)])
        counts = np.diff(np.r_[first, len(rows)])[:, None]
        best = np.add.reduceat(np.log(each + 1e-4), first).argmax(axis=1)
        mean = np.add.reduceat(each, first, dtype=np.float64) / counts
        return best, np.clip(mean[np.arange(len(best)), best], 0, 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def held_out() -> Column:
    """Whether a document's language is kept for testing, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _some_windows(block: Block) -> dict[str, pa.Array]:
    """Up to ``SAMPLE_WINDOWS`` windows of each text, chosen by a hash from all of it."""
    rows, first = windows(block.data, block.bounds)
    counts = np.diff(np.r_[first, len(rows)])
    text = np.repeat(np.arange(len(first)), counts)
    number = np.arange(len(rows)) - first[text]
    own = byte_hashes(block.data, block.bounds[:-1], block.bounds[1:])
    order = np.lexsort((mixed(own[text] + number.astype(np.uint64)), text))
    taken = pa.array([row.tobytes() for row in rows[order[number < SAMPLE_WINDOWS]]], pa.binary())
    ends = np.cumsum(np.minimum(counts, SAMPLE_WINDOWS))
    return {"windows": pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), taken)}


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Train the network on about ``sample`` texts of each language, chosen by a hash of their ids.

    Learns from windows anywhere in these texts. Leaves out held-out documents and rows with a null id, language
    or text. None if nothing is left.
    """
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = known.groupBy("lang").count().withColumn("share", sample / F.col("count"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(sizes), "lang").where(chance < F.col("share"))
    cut = with_results(chosen, "some", "windows array<binary>", _some_windows, keep=["lang"])
    found = sorted(cut.select("lang", F.explode("some.windows").alias("window")).collect())
    if not found:
        return None
    languages = sorted({r["lang"] for r in found})
    rows = np.frombuffer(b"".join(r["window"] for r in found), np.uint8).reshape(len(found), -1)
    network = ByteNetwork(languages)
    network.fit(rows, np.array([languages.index(r["lang"]) for r in found]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork, result: str, keep: list[str]) -> DataFrame:
    """Add the struct ``result`` with each whole text's language ``lang_pred`` and its ``score``, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def compute(block: Block) -> dict[str, pa.Array]:
        best, score = shared.value.predict(block.data, block.bounds)
        names = [shared.value.languages[b] for b in best]
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score, pa.float64())}

    return with_results(docs, result, "lang_pred string, score double", compute, keep=keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``documents``, learnt from its own ``lang`` column.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if no language is known.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    network = fit_languages(docs)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(network is not None)
    texts = docs.select("doc_id", "text", lettered.alias("lettered"))
    found = predict_languages(texts, network or ByteNetwork([UNDETERMINED]), "found", ["doc_id", "lettered"])
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
