"""Groups of equal size against the exact optimum for small inputs, and their laws on the tables."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from convene.operators.balance import equal_seats
from convene.plans import groups as PG


def _total(vectors, dealt, means):
    return (dealt * ((vectors[:, None] - means) ** 2).sum(axis=2)).sum()


@pytest.mark.parametrize("seed", range(25))
def test_no_other_deal_to_the_same_means_is_better(seed):
    pick = np.random.default_rng(seed)
    people = pick.integers(0, 2, (pick.integers(1, 9), 3)) + np.array([0, 0, 0.1]) * pick.integers(0, 3, (1, 1))
    vectors, weights = np.unique(people, axis=0, return_counts=True)
    dealt = equal_seats(vectors, weights, 3, seed)
    sizes = dealt.sum(axis=0)
    assert (dealt.sum(axis=1) == weights).all() and sizes.max() - sizes.min() <= 1 and len(sizes) == min(3, len(people))
    means = dealt.T @ vectors / sizes[:, None]
    apart = ((people[:, None] - means) ** 2).sum(axis=2)
    every = itertools.permutations(np.repeat(np.arange(len(sizes)), sizes))
    least = min(apart[np.arange(len(people)), list(order)].sum() for order in set(every))
    assert _total(vectors, dealt, means) <= least + 1e-9


def test_many_people_are_dealt_well():
    pick = np.random.default_rng(5)
    people = np.column_stack([pick.integers(0, 2, (5000, 7)), 0.1 * pick.integers(0, 40, 5000)])
    vectors, weights = np.unique(people, axis=0, return_counts=True)
    dealt = equal_seats(vectors, weights, 5, 1)
    assert set(dealt.sum(axis=0)) == {1000} and (dealt.sum(axis=1) == weights).all()


def test_groups_of_every_event_are_equal(spark, sf001):
    rows = PG.equal_discussion_groups(spark, sf001).collect()
    people = Counter(r["event_id"] for r in rows)
    assert len({r["attendee_id"] for r in rows}) == len(rows) == spark.read.parquet(f"{sf001}/attendees.parquet").count()
    groups = defaultdict(list)
    for r in rows:
        groups[r["event_id"], r["group_no"]].append(r["attendee_id"])
    for event, n in people.items():
        own = [groups[event, g + 1] for g in range(min(5, n))]
        assert {len(g) for g in own} <= {n // len(own), -(-n // len(own))}
        assert [min(g) for g in own] == sorted(min(g) for g in own)
    again = PG.equal_discussion_groups(spark, sf001).repartition(3).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in rows}
