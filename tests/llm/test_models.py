"""Models trained on made-up texts and tried on others."""

import math
import random

import pytest
from pyspark.sql import functions as F

from convene.llm import language, quality, toxicity
from tests.llm.conftest import WORDS, prose

# Made-up insults.
BAD = ["grobnik", "zlurfing", "wuxhead"]


def _labelled(spark, n=400):
    pick = random.Random(5)
    rows = []
    for i in range(n):
        words = prose(i, pick.randint(20, 200)).split()
        if i % 3 == 0:
            words[pick.randrange(len(words))] = pick.choice(BAD)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_finds_insults_and_misspellings(spark, odd_documents):
    table = _labelled(spark)
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model, "found").where(toxicity.held_out())
    right = scored.select(F.avg(((F.col("found.score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    misspelt = spark.createDataFrame([(1, f"{prose(900, 30)} grobbnik {prose(901, 30)}"), (2, prose(900, 60))], "doc_id int, text string")
    scores = {r["doc_id"]: r["found"]["score"] for r in toxicity.score_toxicity(misspelt, model, "found").collect()}
    assert scores[1] > scores[2]
    labels = table.select("doc_id", "toxic")
    kept = toxicity.without_toxic(odd_documents, labels.where(F.lit(False)))
    assert kept.columns == odd_documents.columns
    odd = toxicity.score_toxicity(odd_documents, model, "score").collect()
    assert len(odd) == odd_documents.count() and all(0 <= r["score"]["score"] <= 1 for r in odd)


def test_languages(spark, tmp_path):
    pick = random.Random(3)
    vowels = {"aa": "aeo", "bb": "iuy"}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        text = " ".join("".join(pick.choice("klmnrst") + pick.choice(vowels[lang]) for _ in range(3)) for _ in range(40))
        rows.append((i, text, lang))
    rows += [(500, None, "aa"), (501, "12 34 !", "bb"), (502, "", None), (503, "kalo", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    tested = [r for r in rows[:400] if got[r[0]]["held_out"]]
    assert len(tested) > 50 and sum(got[i]["lang_pred"] == lang for i, _, lang in tested) > 0.95 * len(tested)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (500, 501, 502))


def test_languages_are_learnt_from_whole_texts(spark):
    # Made-up texts that differ only after a long heading.
    heading = "kolo mano " * 150
    rows = []
    for i in range(400):
        pick = random.Random(i)
        words = ["".join(pick.choice("klmnrst") + pick.choice("iuy" if i % 2 else "aeo") for _ in range(3)) for _ in range(600)]
        rows.append((i, heading + " ".join(words), "bb" if i % 2 else "aa"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_languages(docs, language.fit_languages(docs), "found", ["doc_id", "lang"]).where(language.held_out())
    assert found.select(F.avg((F.col("found.lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_resampling_prefers_texts_like_the_good_ones(spark):
    good = [(i, " ".join(random.Random(i).choices(WORDS[:12], k=30))) for i in range(200)]
    junk = [(i, " ".join(random.Random(i).choices(WORDS[12:], k=30))) for i in range(200, 400)]
    docs = spark.createDataFrame([*good, *junk, (400, None), (401, "")], "doc_id long, text string")
    out = quality.resample(docs, docs.where("doc_id < 50").select("doc_id"), share=0.25).toPandas().set_index("doc_id")
    assert out.selected.sum() == 100
    assert out.selected[out.index < 200].sum() >= 95
    assert out.log_weight[400] == out.log_weight[401] == 0


def test_every_good_text_counts(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("kan"), "id").alias("text"))
    # If all texts are good, both models are the same and no text weighs more than another.
    weights = quality.resample(docs, docs.select("doc_id")).agg(F.min("log_weight"), F.max("log_weight")).first()
    assert tuple(weights) == (0, 0)


def test_weight_is_the_ratio_of_probabilities(spark):
    docs = spark.createDataFrame([(i, "lo" if i % 2 else "kan") for i in range(20)] + [(20, "kan, kan")], "doc_id int, text string")
    got = {r["doc_id"]: r["log_weight"] for r in quality.resample(docs, docs.where("text = 'kan'").select("doc_id")).collect()}
    # Among n-grams, "kan" is 10 of 10 good ones and 12 of 23 in all, "lo" 0 and 10, "kan kan" 0 and 1.
    rest = quality.BUCKETS / 2
    kan, lo, pair = (math.log((a + 0.5) / (10 + rest) / ((b + 0.5) / (23 + rest))) for a, b in ((10, 12), (0, 10), (0, 1)))
    assert [got[0], got[1], got[20]] == pytest.approx([kan, lo, 2 * kan + pair])


def test_top_share_is_exact(spark):
    for values in ([1.0] * 9, [float(i * i) for i in range(101)], [0.0, 1e-300, 1e300, -5.0]):
        table = spark.createDataFrame([(v,) for v in values], "key double")
        cut = quality.top_share(table, "key", 0.5)
        assert cut == sorted(values, reverse=True)[round(len(values) / 2) - 1]
