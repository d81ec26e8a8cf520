"""Quality selection by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted: one over texts known to be
good, one over all texts. A text's weight is the ratio of its probabilities under the two. Gumbel noise added to
the log of the weights makes the texts with the highest sums a sample without replacement in which every text has its
weight's chance. Long texts have weights far apart, so the noise decides between texts of about equal weight only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.text import ALNUM, LOWER, Block, find_words, mixed, text_blocks, with_results, word_hashes
from convene.operators.common import materialize
from convene.session import table_path

#: Hash buckets of the n-gram models.
BUCKETS = 1 << 16
#: Share of all texts to select.
SELECT = 0.5
SEED = 17

_SMOOTHING = 0.5


def hashed_ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a block, text by text, and the number in each text."""
    data = LOWER[block.data]
    words = find_words(data, block.bounds, ALNUM)
    single = word_hashes(data, words)
    double = mixed(single[:-1] * np.uint64(3) + single[1:])
    text = words.text_of
    together = np.flatnonzero(text[1:] == text[:-1])
    buckets = np.concatenate([single, double[together]]) % np.uint64(BUCKETS)
    order = np.argsort(np.concatenate([text, text[together]]), kind="stable")
    counts = words.per_text
    return buckets[order].astype(np.int64), counts + np.maximum(counts - 1, 0)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs(text, good)``, and in the good ones: an array of two rows.

    Tasks add up what they read, so what is shuffled depends on the number of tasks and buckets only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for block in text_blocks(batches):
            buckets, counts = hashed_ngrams(block)
            good = np.repeat(block.rows.column("good").to_numpy(zero_copy_only=False).astype(bool), counts)
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[good], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.record_batch({"bucket": used, "raw": total[0, used], "target": total[1, used]})

    counted = docs.select("text", "good").mapInArrow(run, "bucket long, raw long, target long")
    sums = counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy(np.int64).reshape(-1, 3)
    out = np.zeros((2, BUCKETS), np.int64)
    out[:, sums[:, 0]] = sums[:, 1:].T
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """For each bucket, the log of its probability in good texts over that in all texts."""
    smooth = counts + _SMOOTHING
    share = smooth / smooth.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def top_share(scored: DataFrame, key: str, share: float) -> float | None:
    """The value from which on ``key`` belongs to the highest ``share`` of rows, found exactly by narrowing its range.

    Each round counts rows in equal steps of the range that holds the value, so no task sorts or gathers all rows.
    """
    low, high, rows = scored.agg(F.min(key), F.max(key), F.count(key)).first()
    wanted = round(rows * share)
    if not wanted:
        return None
    above = 0
    while low < high:
        width = (high - low) / 4096
        if low + width == low:
            return low
        step = F.least(F.floor((F.col(key) - low) / width), F.lit(4095))
        inside = scored.where(F.col(key).between(low, high)).groupBy(step.alias("step"))
        steps = inside.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("a"), F.max(key).alias("b")).collect()
        for r in sorted(steps, reverse=True):
            if above + r["n"] >= wanted:
                low, high = r["a"], r["b"]
                break
            above += r["n"]
        if above + r["n"] == wanted:
            break
    return low


def resample(docs: DataFrame, good: DataFrame, share: float = SELECT, seed: int = SEED) -> DataFrame:
    """Select about ``share`` of ``docs(doc_id, text)`` so that they resemble the texts whose ids are in ``good(doc_id)``.

    The model of good texts is counted over all of them, that of raw text over all documents.
    Returns ``doc_id, log_weight, key, selected`` for every document. Texts without words, and null ones, have
    weight 1. The noise depends on ``seed`` and the id only; repeated documents share their fate.
    """
    known = good.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().withColumn("good", F.lit(True))
    # Always a merge join: no task holds all good ids, and cost grows evenly with the input.
    named = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id", "left").withColumn("good", F.col("good").isNotNull())
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(ngram_counts(named)))

    def compute(block: Block) -> dict[str, pa.Array]:
        buckets, counts = hashed_ngrams(block)
        text = np.repeat(np.arange(len(block)), counts)
        return {"log_weight": pa.array(np.bincount(text, ratios.value[buckets], len(block)))}

    weighed = with_results(docs, "found", "log_weight double", compute, keep=["doc_id"])
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    scored = materialize(weighed.select("doc_id", "found.log_weight").withColumn("key", noisy))
    cut = top_share(scored, "key", share)
    return scored.withColumn("selected", F.lit(False) if cut is None else F.col("key") >= cut)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Half of ``documents``, chosen to resemble those that ``labels`` marks as good."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return resample(spark.read.parquet(table_path(folder, "documents")), labels.where(F.col("quality") == 1))
