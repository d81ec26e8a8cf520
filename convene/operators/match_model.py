"""How likely two records are the same person, learnt from how often their fields agree.

A share of all pairs are matches. Each comparison of two fields holds with one chance among matches and with another
among the other pairs. The model finds the share and the chances that make the comparisons of all pairs most
likely; no labelled pairs are needed. Pairs are never listed for that: how many agree on some
fields follows from how often each value occurs on either side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Comparisons, and the field that each one compares. Their places are the bits of a set of comparisons.
COMPARISONS = {"same_address": "address", "same_first_name": "first", "same_last_name": "last", "same_company": "company"}

_FIELDS = list(COMPARISONS.values())
_ALL = 1 << len(_FIELDS)


@dataclass(frozen=True)
class MatchModel:
    """The share of matches, and the chance of each comparison among matches and among other pairs."""

    share: float
    matches: np.ndarray
    others: np.ndarray

    def probability(self, known: int, equal: int) -> float:
        """The chance that a pair matches whose fields ``known`` can be compared and ``equal`` of them agree."""
        odds = self.share, 1 - self.share
        for bit in range(len(_FIELDS)):
            if known >> bit & 1:
                agree = equal >> bit & 1
                odds = tuple(o * (c[bit] if agree else 1 - c[bit]) for o, c in zip(odds, (self.matches, self.others), strict=True))
        return odds[0] / (odds[0] + odds[1]) if odds[0] else 0.0


def _known(addresses: Column) -> Column:
    """The set of fields that a record has. ``addresses`` is empty if it has none."""
    has = [F.size(addresses) > 0, *[F.col(field).isNotNull() for field in _FIELDS[1:]]]
    return sum((F.when(there, 1 << bit).otherwise(0) for bit, there in enumerate(has)), F.lit(0))


def _keyed(records: DataFrame, sets: list[int]) -> DataFrame:
    """Every record once for each of the ``sets`` of fields that it has, and each of its addresses if they are among them.

    Adds the columns ``fields`` and, for each field, its value or '' outside the set.
    """
    fits = F.filter(F.array(*map(F.lit, sets)), lambda s: s.bitwiseAND(F.col("known")) == s)
    rows = records.withColumn("fields", F.explode(fits))
    inside = [F.col("fields").bitwiseAND(F.lit(1 << bit)) != 0 for bit in range(len(_FIELDS))]
    rows = rows.withColumn("k_address", F.explode(F.when(inside[0], F.col("addresses")).otherwise(F.array(F.lit("")))))
    return rows.select("*", *[F.when(inside[b], F.col(f)).otherwise("").alias(f"k_{f}") for b, f in enumerate(_FIELDS) if b])


_KEYS = ["fields", *[f"k_{field}" for field in _FIELDS]]


def pattern_counts(left: DataFrame, right: DataFrame) -> dict[tuple[int, int], int]:
    """How many pairs of a left and a right record can be compared on just the fields ``known`` and agree on just ``equal``.

    Both frames have ``addresses`` (an array), ``first``, ``last`` and ``company``; left records have one address at most.
    """
    sides = [
        _keyed(side.withColumn("known", _known(F.col("addresses"))), list(range(_ALL)))
        .groupBy(*_KEYS, F.col("known").alias(name))
        .agg(F.count(F.lit(1)).alias(f"n_{name}"))
        for side, name in ((left, "a"), (right, "b"))
    ]
    pairs = sides[0].join(sides[1], _KEYS).groupBy("fields", F.col("a").bitwiseAND(F.col("b")).alias("known"))
    rows = pairs.agg(F.sum(F.col("n_a").cast("decimal(38, 0)") * F.col("n_b")).alias("n")).collect()
    # Counts of pairs that agree on a set of fields at least; taking out larger sets leaves those that agree on no more.
    at_least = {(r["known"], r["fields"]): int(r["n"]) for r in rows}
    found = {}
    for known, equal in at_least:
        larger = [s for s in range(_ALL) if s & equal == equal and s & known == s]
        found[known, equal] = sum((-1) ** (s ^ equal).bit_count() * at_least.get((known, s), 0) for s in larger)
    return {pattern: n for pattern, n in found.items() if n}


def fit_matches(counts: dict[tuple[int, int], int], starts: int = 12) -> MatchModel:
    """The most likely model for these patterns, by expectation maximisation from several starts."""
    bits = np.arange(len(_FIELDS))
    known, equal = (np.array([p[i] for p in counts])[:, None] >> bits & 1 for i in range(2))
    n = np.array(list(counts.values()), float)
    n /= n.sum()
    least = 1e-300

    def run(share: float, chances: np.ndarray, rounds: int) -> tuple[float, float, np.ndarray]:
        before = -np.inf
        for turn in range(rounds):
            logs = [(equal * np.log(c + least) + (known - equal) * np.log(1 - c + least)).sum(axis=1) for c in chances]
            weighted = np.array([np.log(share + least) + logs[0], np.log(1 - share + least) + logs[1]])
            total = np.logaddexp(*weighted)
            kinds = np.exp(weighted - total) * n
            share = kinds[0].sum()
            chances = np.array([(k @ equal) / np.maximum(k @ known, least) for k in kinds]).clip(0, 1)
            if turn % 100 == 0:
                likely = float(n @ total)
                if likely - before < 1e-15 * abs(likely):
                    break
                before = likely
        return float(n @ total), share, chances

    draw = np.random.default_rng(1)
    overall = (n @ equal) / np.maximum(n @ known, least)
    first = [(float(overall[0]), np.array([np.full(len(bits), 0.9), overall]))]
    first += [(10.0 ** draw.uniform(-6, -0.3), np.array([draw.uniform(0.05, 1, len(bits)), overall])) for _ in range(starts - 1)]
    _, share, chances = max((run(*start, 3000) for start in first), key=lambda found: found[0])
    _, share, chances = run(share, chances, 100_000)
    if chances[0][0] < chances[1][0]:
        share, chances = 1 - share, chances[::-1]
    return MatchModel(float(share), chances[0], chances[1])


def likely_matches(
    left: DataFrame, right: DataFrame, model: MatchModel, patterns: list[tuple[int, int]], least: float = 0.5
) -> DataFrame:
    """Pairs that match with probability ``least`` or more: all other columns of both sides, comparisons and ``probability``.

    ``patterns`` are those that occur. Pairs are joined on the smallest sets of fields on which likely matches
    agree. Records that agree on nothing are never matches.
    """
    likely = {p: model.probability(*p) for p in patterns}
    likely = {p: chance for p, chance in likely.items() if chance >= least and p[1]}
    sets = sorted({equal for _, equal in likely}, key=lambda s: (s.bit_count(), s))
    sets = [s for i, s in enumerate(sets) if not any(t & s == t for t in sets[:i])]
    rows = [_keyed(side.withColumn("known", _known(F.col("addresses"))), sets or [_ALL]) for side in (left, right)]
    own = ["addresses", "first", "last", "company", "known"]
    a, b = (side.withColumnsRenamed({c: f"{c}_{name}" for c in own}) for side, name in zip(rows, "ab", strict=True))
    agree = {"address": F.arrays_overlap("addresses_a", "addresses_b")} | {f: F.col(f"{f}_a") == F.col(f"{f}_b") for f in _FIELDS[1:]}
    both = F.col("known_a").bitwiseAND(F.col("known_b"))
    compared = {
        name: F.when(both.bitwiseAND(F.lit(1 << bit)) != 0, agree[field]) for bit, (name, field) in enumerate(COMPARISONS.items())
    }
    pairs = a.join(b, _KEYS).withColumns(compared).withColumn("_known", both)
    equal = sum((F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(COMPARISONS)), F.lit(0))
    # A pair that meets on several sets counts on the first of them.
    first = F.coalesce(*[F.when(F.col("_equal").bitwiseAND(F.lit(s)) == s, s) for s in sets], F.lit(-1))
    chances = [F.when((F.col("_known") == known) & (F.col("_equal") == same), chance) for (known, same), chance in likely.items()]
    pairs = pairs.withColumn("_equal", equal).where(F.col("fields") == first)
    kept = [c for side in (left, right) for c in side.columns if c not in own]
    found = pairs.select(*kept, *COMPARISONS, F.coalesce(*chances, F.lit(None).cast("double")).alias("probability"))
    return found.where(F.col("probability").isNotNull())
