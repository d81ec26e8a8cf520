"""Fingerprints against the exact sets of shingles."""

import pytest
from pyspark.sql import functions as F

from convene.llm import fingerprints as P
from tests.llm.conftest import prose


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[max(0, i - 4) : i + 1]) for i in range(len(words))}


@pytest.fixture(scope="module")
def pairs(spark, odd_documents):
    """Every odd document beside every other one, with both fingerprints."""
    docs = odd_documents.select("doc_id", "text").distinct().withColumn("p", P.fingerprint(F.col("text")))
    rows = docs.collect()
    kind = "a string, b string, p array<long>, q array<long>"
    return spark.createDataFrame([(x["text"], y["text"], x["p"], y["p"]) for x in rows for y in rows], kind)


def test_likeness_is_near_the_exact_one(pairs):
    p, q = F.col("p"), F.col("q")
    found = pairs.select("a", "b", P.resemblance(p, q).alias("like"), P.containment(p, q).alias("part"), P.shingle_count(p).alias("n"))
    for r in found.collect():
        a, b = _shingles(r["a"]), _shingles(r["b"])
        few = len(a | b) <= P.HASHES
        assert r["like"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if few else 0.15)
        if few or 2 * len(a) > len(b):
            assert r["part"] == pytest.approx(len(a & b) / len(a) if a else 1, abs=1e-9 if few else 0.15)
        else:
            assert r["part"] is None or 0 <= r["part"] <= 1
        assert r["n"] == pytest.approx(len(a), rel=0.3 if len(a) >= P.HASHES else 0)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "One  two\tthree"), (2, "one two three"), (3, None), (4, " \n"), (5, "one two")]
    docs = spark.createDataFrame(rows, "id int, text string").select("id", P.as_text(P.fingerprint(F.col("text"))).alias("p"))
    got = dict(docs.collect())
    assert got[1] == got[2] != got[5] and got[3] == got[4] == "" and len(got[1]) == 3 * 16


def test_parts_merge_to_the_whole(spark):
    texts = [prose(i, 50 * i) for i in range(5)]
    docs = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)] + [(7, None)], "part int, text string")
    prints = docs.withColumn("p", P.fingerprint(F.col("text")))
    whole = {}
    for r in prints.collect():
        whole.setdefault(r["part"], set()).update(r["p"])
    got = {r["part"]: r["p"] for r in P.merged_by(prints, ["part"], "p").collect()}
    assert got == {part: sorted(p)[: P.HASHES] for part, p in whole.items() if p}
    both = spark.createDataFrame([(got[0], got[1])], "a array<long>, b array<long>").select(P.merged(F.col("a"), F.col("b"))).first()[0]
    assert both == sorted(whole[0] | whole[1])[: P.HASHES]
