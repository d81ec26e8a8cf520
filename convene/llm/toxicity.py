"""Toxic documents by averaged subword embeddings under a linear softmax, trained jointly in NumPy.

A word is seen as the hashed n-grams of its bytes, edges included. A misspelt word that was
never seen still shares most of them, and so most of its vector, with the word it stands for.
The vectors of a passage of a few words are averaged and a linear softmax scores
the average. A text is as toxic as its worst passage, so one insult counts as much in a long text as in a
short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.text import ALNUM, LOWER, Block, text_blocks, unused_name, with_results
from convene.session import table_path

#: About how many labelled texts of each class the model is fitted on.
SAMPLE = 1200
#: Words in a passage.
PASSAGE = 5
NGRAMS = (3, 4, 5)
#: Passages of a harmless text that each round of training learns from: those that look worst.
CLEAN_PASSAGES = 6
#: The same for toxic texts, which may have a single toxic passage.
TOXIC_PASSAGES = 1

DECAY = 1e-5

_BUCKET_BITS = 17
_DIMENSIONS = 8
_PRIME = np.uint32(0x01000193)


def passages(data: np.ndarray, bounds: np.ndarray, size: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of texts, one row for each place; the places where passages begin; each text's first passage.

    Number 0 stands for no n-gram. Every text has at least one passage, even an empty one.
    """
    lengths = np.diff(bounds)
    spaced = np.full(len(data) + len(lengths) + max(NGRAMS), 0x20, np.uint8)
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)
    lower = LOWER[data]
    spaced[place] = np.where(ALNUM[lower], lower, 0x20)
    inside = spaced != 0x20
    n = len(data) + len(lengths)
    grams = np.zeros((n, len(NGRAMS)), np.int32)
    hashed = spaced[:n].astype(np.uint32)
    clear = np.ones(n, bool)
    for k in range(1, max(NGRAMS)):
        if k > 1:
            clear &= inside[k - 1 : n + k - 1]
        hashed = (hashed ^ np.uint32(k)) * _PRIME + spaced[k : n + k]
        if k + 1 in NGRAMS:
            bucket = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
            grams[:, NGRAMS.index(k + 1)] = np.where(clear, bucket | np.uint32(1), 0)
    begins = np.flatnonzero(inside[1:n] & ~inside[: n - 1])
    texts = bounds[:-1] + np.arange(len(lengths))
    first_word = np.searchsorted(begins, texts)
    step = np.arange(len(begins)) - np.repeat(first_word, np.diff(np.r_[first_word, len(begins)]))
    starts = np.union1d(texts, begins[(step % size == 0) & (step > 0)])
    return grams, starts, np.searchsorted(starts, texts)


class SubwordModel:
    """Embeddings of hashed n-grams and a linear softmax over their average."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (1 << _BUCKET_BITS, _DIMENSIONS)).astype(np.float32)
        self.vectors[0] = 0
        self.weights = random.normal(0, 0.5, (_DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: list[int], rounds: int = 20, lot: int = 128, rate: float = 0.05) -> None:
        """Train embeddings and softmax together with Adam, on the passages that look worst in each round."""
        parts = [passages(b.data, b.bounds) for b in text_blocks(iter([pa.record_batch({"text": texts})]))]
        before = np.cumsum([0, *(len(g) for g, _, _ in parts)])
        grams = np.concatenate([g for g, _, _ in parts])
        starts = np.concatenate([s + n for (_, s, _), n in zip(parts, before, strict=False)])
        before = np.cumsum([0, *(len(s) for _, s, _ in parts)])
        first = np.concatenate([f + n for (_, _, f), n in zip(parts, before, strict=False)])
        target = np.array(labels)
        ends = np.r_[starts[1:], len(grams)]
        lasts = np.r_[first[1:], len(starts)]
        parts = [self.vectors, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        random = np.random.default_rng(1)
        step = 0
        for _ in range(rounds):
            taught, of = self._worst(grams, starts, first, lasts, np.where(target == 1, TOXIC_PASSAGES, CLEAN_PASSAGES))
            order = random.permutation(len(taught))
            for begin in range(0, len(order), lot):
                some = order[begin : begin + lot]
                spans = [grams[starts[p] : ends[p]].ravel() for p in taught[some]]
                spans = [s[s > 0] for s in spans]
                sizes = np.array([max(1, len(s)) for s in spans])
                which = np.repeat(np.arange(len(some)), [len(s) for s in spans])
                used = np.concatenate(spans)
                mean = np.stack([np.bincount(which, self.vectors[used, d], len(some)) for d in range(_DIMENSIONS)], 1)
                mean /= sizes[:, None]
                off = _softmax(mean @ self.weights + self.bias)
                off[np.arange(len(some)), target[of[some]]] -= 1
                off /= len(some)
                back = (off @ self.weights.T) / sizes[:, None]
                rows, at = np.unique(used, return_inverse=True)
                slope = np.stack([np.bincount(at, back[which, d], len(rows)) for d in range(_DIMENSIONS)], 1)
                slope += DECAY * self.vectors[rows]
                step += 1
                slopes = [(rows, slope), (slice(None), mean.T @ off + 1e-4 * self.weights), (slice(None), off.sum(0))]
                for part, (m, v), (at, g) in zip(parts, moments, slopes, strict=True):
                    m[at] = 0.9 * m[at] + 0.1 * g
                    v[at] = 0.99 * v[at] + 0.01 * g * g
                    part[at] -= rate * m[at] / (1 - 0.9**step) / (np.sqrt(v[at] / (1 - 0.99**step)) + 1e-8)

    def calibrate(self, texts: list[str], labels: list[int]) -> None:
        """Shift the scores so that 0.5 parts these texts, which ``fit`` has not seen, with the least error.

        Errors count as shares of either class. Between cuts of equal error the middle one is taken.
        """
        blocks = text_blocks(iter([pa.record_batch({"text": texts})]))
        logits = np.concatenate([self._text_logits(b.data, b.bounds) for b in blocks])
        order = np.argsort(logits)
        logits, toxic = logits[order], np.array(labels)[order] == 1
        if toxic.all() or not toxic.any():
            return
        missed = np.r_[0, np.cumsum(toxic)] / toxic.sum()
        blamed = 1 - np.r_[0, np.cumsum(~toxic)] / (~toxic).sum()
        cuts = np.r_[logits[0] - 1, (logits[1:] + logits[:-1]) / 2, logits[-1] + 1]
        best = np.flatnonzero(missed + blamed <= (missed + blamed).min() + 1e-12)
        self.bias[1] -= cuts[best[len(best) // 2]]

    def _passage_logits(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        table = (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)
        table[0] = 0
        total = np.zeros(len(grams), np.float32)
        count = np.zeros(len(grams), np.int32)
        for column in grams.T:
            total += table[column]
            count += column > 0
        mean = np.add.reduceat(total, starts, dtype=np.float64) / np.maximum(1, np.add.reduceat(count, starts))
        return mean + self.bias[1] - self.bias[0]

    def _worst(self, grams, starts, first, lasts, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` most toxic passages of each text, and the texts they are from."""
        text = np.repeat(np.arange(len(first)), lasts - first)
        order = np.lexsort((self._passage_logits(grams, starts), text))
        taught = np.arange(len(order)) >= (lasts - most)[text]
        return order[taught], text[taught]

    def _text_logits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        grams, starts, first = passages(data, bounds)
        return np.maximum.reduceat(self._passage_logits(grams, starts), first)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._text_logits(data, bounds), -700, 700)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def held_out() -> Column:
    """Whether a document's label is kept for testing, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SubwordModel:
    """Fit the model on about ``sample`` texts of each class, chosen by a hash of their ids.

    Leaves out held-out documents, and rows with a null id, label or text. If there is no label at
    all, the model is untrained and scores every text the same.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, sample / sizes.get(1, 1)).otherwise(sample / sizes.get(0, 1))
    chosen = known.where(chance < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("toxic", "text").orderBy(F.xxhash64(F.lit(1), "doc_id"), "text").collect()
    tested = len(rows) // 5
    model = SubwordModel()
    if rows:
        model.fit([r["text"] for r in rows[tested:]], [r["toxic"] for r in rows[tested:]])
        model.calibrate([r["text"] for r in rows[:tested]], [r["toxic"] for r in rows[:tested]])
    return model


def score_toxicity(docs: DataFrame, model: SubwordModel, result: str, keep: list[str] | None = None) -> DataFrame:
    """Add the struct ``result`` with each whole text's toxicity ``score``, from 0 to 1. Null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(block: Block) -> dict[str, pa.Array]:
        return {"score": pa.array(shared.value.score(block.data, block.bounds), pa.float64())}

    return with_results(docs, result, "score double", compute, keep=keep)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of ``documents``, learnt from ``labels``: score, and 1 if it is 0.5 or more."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = score_toxicity(docs, model, "found", ["doc_id"])
    score = F.col("found.score")
    return scored.select("doc_id", held_out().alias("held_out"), score, (score >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, with their columns as they were."""
    name = unused_name(docs, "found")
    return score_toxicity(docs, fit_toxicity(docs, labels), name).where(F.col(f"{name}.score") < 0.5).drop(name)
