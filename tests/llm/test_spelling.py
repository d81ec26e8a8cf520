"""Spelling variants against comparing all words."""

import random
import re
from collections import Counter

import pytest

from convene.llm.spelling import letter_runs, near_words, spelling_forms, word_counts


def _one_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _near(words):
    return {w: {o for o in words if _one_apart(w, o)} for w in words}


@pytest.fixture(scope="module")
def words():
    """Made-up words of all lengths, few letters and many neighbours."""
    pick = random.Random(3)
    made = {"".join(pick.choice("abÿ") for _ in range(pick.randint(1, 9))) for _ in range(500)}
    made |= {"a" * n for n in (1, 2, 3, 40, 41)} | {"𝒳b", "𝒳c", "b", "𝒳"}
    return {w: pick.choice((1, 2, 5, 6, 30, 150, 900)) for w in sorted(made)}


def test_near_words_equal_comparing_all(spark, words):
    rows = near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len({(r["word"], r["near"]) for r in rows})
    want = {(w, words[w], o, words[o]) for w, near in _near(words).items() for o in near}
    assert {tuple(r) for r in rows} == want


def test_forms_and_roots(spark, words):
    forms = {}
    near = _near(words)
    for word, n in words.items():
        best = min(near[word], key=lambda o: (-words[o], o), default=None)
        if best is not None and words[best] >= 5 * n:
            forms[word] = best

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    want = {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    assert len({root(w) != forms.get(w) for w in forms}) == 2, "some words must be several steps from their root"
    got = spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_words_of_odd_documents(spark, odd_documents):
    docs = odd_documents.withColumnRenamed("kept_id", "word").collect()
    runs = [r for d in docs for r in re.findall("[A-Za-zÀ-ÿ]+", d["text"] or "") if len(r) >= 6]
    counted = word_counts(letter_runs(odd_documents.withColumnRenamed("kept_id", "word"))).collect()
    assert {tuple(r) for r in counted} == {(w, n) for w, n in Counter(runs).items() if n >= 5}
    upper = spark.createDataFrame([("ÉCLAIRS Éclairs plain7words",), (None,), ("",)], "text string")
    assert sorted(r["word"] for r in letter_runs(upper, letters=5).collect()) == ["plain", "words", "Éclairs", "Éclairs"]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
