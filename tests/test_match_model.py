"""The match model against listing all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from convene.operators import match_model as MM


def _people(n, seed):
    """Made-up records; every value may be missing, and right-hand records may have a second address."""
    pick = random.Random(seed)
    some = lambda kind, k: None if pick.random() < 0.15 else f"{kind}{pick.randrange(k)}"
    return [(i, [a for a in (some("a", 60),) if a], some("f", 12), some("l", 20), some("c", 5)) for i in range(n)]


def _pattern(x, y):
    known = [bool(x[1] and y[1]), *[x[i] is not None and y[i] is not None for i in (2, 3, 4)]]
    equal = [bool(set(x[1]) & set(y[1])), *[x[i] == y[i] for i in (2, 3, 4)]]
    return tuple(k and e if k else None for k, e in zip(known, equal, strict=True))


def _bits(pattern):
    known = sum(1 << i for i, p in enumerate(pattern) if p is not None)
    return known, sum(1 << i for i, p in enumerate(pattern) if p)


@pytest.fixture(scope="module")
def sides(spark):
    left, right = _people(150, 1), [(i, a + [f"b{i % 7}"] * bool(a), *x) for i, a, *x in _people(120, 2)]
    left = [(i, right[i][1][:1], *right[i][2:]) if i < 60 else x for i, x in enumerate(left)]
    kind = "{} int, addresses array<string>, first string, last string, company string"
    return left, right, spark.createDataFrame(left, kind.format("g")), spark.createDataFrame(right, kind.format("m"))


def test_patterns_equal_listing_all_pairs(sides):
    left, right, a, b = sides
    assert MM.pattern_counts(a, b) == Counter(_bits(_pattern(x, y)) for x in left for y in right)


def _likelihood(counts, share, matches, others):
    total = 0.0
    for (known, equal), n in counts.items():
        kinds = [share, 1 - share]
        for bit in range(4):
            if known >> bit & 1:
                kinds = [k * (c[bit] if equal >> bit & 1 else 1 - c[bit]) for k, c in zip(kinds, (matches, others), strict=True)]
        total += n * np.log(sum(kinds))
    return total


def test_no_other_model_nearby_is_likelier(sides):
    counts = MM.pattern_counts(*sides[2:])
    model = MM.fit_matches(counts)
    assert model.matches[0] > model.others[0]
    best = _likelihood(counts, model.share, model.matches, model.others)
    pick = np.random.default_rng(1)
    for _ in range(300):
        share, *chances = (np.clip(v * np.exp(pick.normal(0, 0.02, np.shape(v))), 0, 1 - 1e-12) for v in (model.share, model.matches, model.others))
        assert _likelihood(counts, share, *chances) <= best + 1e-6


def test_likely_pairs_equal_listing_all_pairs(sides):
    left, right, a, b = sides
    counts = MM.pattern_counts(a, b)
    model = MM.fit_matches(counts)
    for least in (0.5, 0.05):
        rows = MM.likely_matches(a, b, model, list(counts), least).collect()
        want = {}
        for x in left:
            for y in right:
                pattern = _pattern(x, y)
                if any(pattern) and model.probability(*_bits(pattern)) >= least:
                    want[x[0], y[0], *pattern] = model.probability(*_bits(pattern))
        got = {tuple(r)[:6]: r["probability"] for r in rows}
        assert len(rows) == len(want) > 30 and got == pytest.approx(want)
