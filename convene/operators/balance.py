"""Discussion groups of equal size: k-means in which every group has its fixed number of seats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.operators.clustering import numbered_groups
from convene.operators.common import spread_rank

#: Sweeps over the groups' prices before seats are dealt.
SWEEPS = 60


def _seat_prices(apart: np.ndarray, weights: np.ndarray, seats: np.ndarray) -> np.ndarray:
    """Prices at which about as many people want each group as it has seats.

    As in an auction, each group in turn asks for what fills its seats given the others' prices.
    """
    prices = np.zeros(len(seats))
    for _ in range(SWEEPS):
        before = prices.copy()
        for group in range(len(seats)):
            offers = np.delete(apart + prices, group, axis=1).min(axis=1) - apart[:, group]
            best = np.argsort(-offers, kind="stable")
            last = np.searchsorted(np.cumsum(weights[best]), seats[group])
            prices[group] = offers[best[min(last, len(best) - 1)]]
        prices -= prices.min()
        if np.allclose(prices, before, rtol=0, atol=1e-12):
            break
    return prices


def _deal(apart: np.ndarray, weights: np.ndarray, seats: np.ndarray) -> np.ndarray:
    """How many people of each vector sit in each group, near the least total distance."""
    wanted = apart + _seat_prices(apart, weights, seats)
    ranked = np.argsort(wanted, axis=1, kind="stable")
    best = np.take_along_axis(wanted, ranked, axis=1)
    free, dealt = seats.copy(), np.zeros(apart.shape, np.int64)
    for vector in np.argsort(best[:, 0] - best[:, 1], kind="stable"):
        people = weights[vector]
        for group in ranked[vector]:
            taken = min(people, free[group])
            dealt[vector, group], free[group], people = taken, free[group] - taken, people - taken
    return dealt


def _improve(apart: np.ndarray, dealt: np.ndarray) -> np.ndarray:
    """Move people around circles of groups while that lowers the total distance; then no other deal has a lower one."""
    size = apart.shape[1]
    dealt = dealt.copy()
    while True:
        # The cheapest way to move one person from a group to another, and chains of such moves.
        moves = np.where(dealt[:, :, None] > 0, apart[:, None, :] - apart[:, :, None], np.inf)
        mover, cost = moves.argmin(axis=0), moves.min(axis=0)
        np.fill_diagonal(cost, np.inf)
        step = np.tile(np.arange(size), (size, 1))
        for via in range(size):
            through = cost[:, via, None] + cost[None, via, :]
            shorter = through < cost - 1e-12
            cost, step = np.where(shorter, through, cost), np.where(shorter, step[:, via, None], step)
            if cost.diagonal().min() < -1e-9:
                break
        start = int(cost.diagonal().argmin())
        if cost[start, start] >= -1e-9:
            return dealt
        circle, at = [start], int(step[start, start])
        while at not in circle:
            circle.append(at)
            at = int(step[at, start])
        circle = circle[circle.index(at) :]
        links = [(int(mover[a, b]), a, b) for a, b in zip(circle, circle[1:] + circle[:1], strict=True)]
        people = min(dealt[vector, a] for vector, a, _ in links)
        for vector, a, b in links:
            dealt[vector, a] -= people
            dealt[vector, b] += people


def equal_seats(vectors: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """People of each distinct vector in each of at most ``k`` groups whose sizes differ by one at most.

    Repeats two steps while the total squared distance to the groups' means falls: deal all people at
    the least total distance to the means, and work out the means again.
    """
    n = int(weights.sum())
    k = min(k, n)
    if k == 1:
        return weights[:, None].copy()
    seats = np.full(k, n // k) + (np.arange(k) < n % k)
    draw = np.random.default_rng(seed)
    means = vectors[[draw.choice(len(vectors), p=weights / n)]]
    for _ in range(k - 1):
        chance = weights * ((vectors[:, None] - means) ** 2).sum(axis=2).min(axis=1)
        chance = chance if chance.sum() > 0 else weights
        means = np.vstack([means, vectors[draw.choice(len(vectors), p=chance / chance.sum())]])
    dealt, least = None, np.inf
    while True:
        apart = ((vectors[:, None] - means) ** 2).sum(axis=2)
        found = _improve(apart, _deal(apart, weights, seats) if dealt is None else dealt)
        means = found.T @ vectors / seats[:, None]
        total = (found * ((vectors[:, None] - means) ** 2).sum(axis=2)).sum()
        if total >= least - 1e-12:
            return dealt
        dealt, least = found, total


def equal_groups(points: DataFrame, k: int = 5, seed: int = 888) -> DataFrame:
    """Groups of equal size for each event: ``attendee_id, event_id, group_no`` from ``attendee_id, event_id, features``.

    Only an event's distinct vectors, with how many attendees share each, meet in one task: topic flags and
    a company value, whose number is limited by how many values these have. Attendees of one vector
    are dealt to its groups in a seeded order.
    """

    def deal(event: pd.DataFrame) -> pd.DataFrame:
        event = event.sort_values("features", key=lambda column: column.map(tuple), ignore_index=True)
        dealt = equal_seats(np.stack(event["features"]), event["w"].to_numpy(), k, seed)
        return event.assign(upto=list(dealt.cumsum(axis=1)))[["event_id", "features", "upto"]]

    points = points.select("attendee_id", "event_id", "features")
    vectors = points.groupBy("event_id", "features").agg(F.count(F.lit(1)).alias("w"))
    seats = vectors.groupBy("event_id").applyInPandas(deal, "event_id long, features array<double>, upto array<long>")
    ranked = spread_rank(points, ["event_id", "features"], "attendee_id", seed, rank_col="_r", size_col="_m")
    group = F.size(F.filter("upto", lambda last: last < F.col("_r")))
    return numbered_groups(ranked.join(seats, ["event_id", "features"]).select("attendee_id", "event_id", group.alias("cid")))
