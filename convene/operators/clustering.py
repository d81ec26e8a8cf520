"""Per-event k-means and principal-component maps over attendee feature vectors.

Both run every event at once as ordinary Spark jobs: the per-event state
(k centres, or a mean and two axes) is a small table keyed by event and joined
to the attendee rows, and every pass over the rows is a map plus a grouped
aggregate with map-side combining. Neither rows nor that state go to the driver.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.operators.common import materialize

#: Squared distances are compared to this many decimals, so that rounding in sums never decides a tie.
DECIMALS = 10
#: Rounds of one job over events of several blocks. Their plan grows with them.
ROUNDS = 5
#: Vectors that a task handles at a time, a few MB.
BLOCK = 1 << 16
#: Up to so many events, their centres are sent to all tasks (a few MB); for more, Spark chooses the join.
FEW_EVENTS = 10_000


def _sq_dist(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _nearest(points: DataFrame, centres: DataFrame, dim: int, k: int) -> DataFrame:
    """``points`` with the ``cid`` of their event's nearest centre; ties go to the smallest."""
    decimals = DECIMALS

    @F.pandas_udf("int")
    def nearest(features: pd.Series, places: pd.Series) -> pd.Series:
        x = np.concatenate(features.to_numpy()).reshape(-1, 1, dim)
        at = np.concatenate(places.to_numpy()).reshape(-1, k, dim)
        away = ((x - at) ** 2).sum(axis=2).round(decimals)
        return pd.Series(np.where(np.isinf(at[:, :, 0]), np.inf, away).argmin(axis=1))

    # A place for each cid, infinitely far away if the event has no such centre.
    nowhere = F.array_repeat(F.lit(float("inf")), dim)
    place = [F.coalesce(F.get(F.filter("centres", lambda c: c["cid"] == i), F.lit(0))["centre"], nowhere) for i in range(k)]
    places = centres.select("event_id", F.flatten(F.array(*place)).alias("_places"))
    return points.join(places, "event_id").select(*points.columns, nearest("features", "_places").alias("cid"))


def _race_draw(seed: int, step: int):
    """Divisor of a weighted draw without replacement: the largest weight / -ln(u) wins, u seeded per vector."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), F.col("features")), F.lit(1 << 52))
    u = (h.cast("double") + 1.0) / float((1 << 52) + 1)
    return -F.log(u)


def _blocks(vecs: DataFrame, k: int, seed: int) -> DataFrame:
    """The vectors in rows of about ``BLOCK`` of one event: values ``x``, weights ``w`` and ``k`` ``draws`` for each, end to end.

    A pass over the vectors then handles a block at a time and hands on one short row for each. ``whole`` blocks hold all of an event.
    """
    pieces = vecs.groupBy("event_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_pieces"))
    draws = F.array(*[_race_draw(seed, step) for step in range(k)])
    vector = F.struct("features", F.col("w").cast("double").alias("w"), draws.alias("draws"))
    piece = F.pmod(F.xxhash64("features"), F.col("_pieces")).alias("_piece")
    packed = vecs.join(pieces, "event_id").select("event_id", "_pieces", piece, vector.alias("_v"))
    packed = packed.groupBy("event_id", "_pieces", "_piece").agg(F.collect_list("_v").alias("_v"))
    return packed.select("event_id", (F.col("_pieces") == 1).alias("whole"), F.flatten("_v.features").alias("x"), F.col("_v.w").alias("w"), F.flatten("_v.draws").alias("draws"))


def _distances():
    """A function of vectors and centres: the squared distance of each vector to each centre, one column a centre."""
    decimals = DECIMALS

    # Defined here so that it ships to the Python workers by value.
    def distances(x, centres):
        return np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1).round(decimals)

    return distances


def _with_centres(blocks: DataFrame, centres: DataFrame, few: bool) -> DataFrame:
    return blocks.join(F.broadcast(centres) if few else centres, "event_id")


def _seed_centres(blocks: DataFrame, dim: int, k: int, few: bool) -> DataFrame:
    """k-means++ seeding per event, made repeatable by seeded hashing instead of random draws.

    The first centre is drawn with probability proportional to the number of
    attendees sharing a vector, each next one proportional to that number times
    the squared distance to the nearest centre so far. Events with fewer than k
    distinct vectors get one centre per vector. Returns ``event_id, centres``.
    """
    distances = _distances()

    def _winner(x, w, draws, step, distance=1.0):
        """A block's winning key and vector; nothing if all its vectors are centres already."""
        keys = w * distance / draws.reshape(-1, k)[:, step]
        best = keys.argmax()
        return [keys[best], *x.reshape(-1, dim)[best]] if keys[best] > 0 else None

    @F.pandas_udf("array<double>")
    def first(x: pd.Series, w: pd.Series, draws: pd.Series) -> pd.Series:
        return pd.Series([_winner(*block, 0) for block in zip(x, w, draws)], dtype=object)

    @F.pandas_udf("array<double>")
    def further(x: pd.Series, w: pd.Series, draws: pd.Series, centres: pd.Series) -> pd.Series:
        found = []
        for *block, flat in zip(x, w, draws, centres):
            near = distances(block[0].reshape(-1, dim), flat.reshape(-1, dim)).min(axis=1)
            found.append(_winner(*block, len(flat) // dim, near))
        return pd.Series(found, dtype=object)

    following = F.slice(F.max_by("won", F.col("won")[0]), 2, dim)
    centres = blocks.select("event_id", first("x", "w", "draws").alias("won")).groupBy("event_id").agg(following.alias("next"))
    centres = centres.select("event_id", F.array(F.struct(F.lit(0).alias("cid"), F.col("next").alias("centre"))).alias("centres"))
    for step in range(1, k):
        won = further("x", "w", "draws", F.flatten("centres.centre")).alias("won")
        picked = _with_centres(blocks, centres, few).select("event_id", "centres", won).groupBy("event_id").agg(
            F.any_value("centres").alias("centres"), following.alias("next")
        )
        grown = F.array_append("centres", F.struct(F.lit(step).alias("cid"), F.col("next").alias("centre")))
        centres = picked.select("event_id", F.when(F.col("next").isNull(), F.col("centres")).otherwise(grown).alias("centres"))
    return centres


def _sums(dim: int, k: int):
    """For a block and its event's centres: for each of ``k`` centres, the weighted sum of its nearest vectors, then their weight.

    A block that holds the whole event needs no others to move its centres, so it does all its rounds at once.
    """
    distances = _distances()

    def _settle(x, w, centres, cids, whole):
        while True:
            own = cids[distances(x, centres).argmin(axis=1)]
            totals = np.stack([np.bincount(own, w * column, k) for column in x.T] + [np.bincount(own, w, k)], axis=1)
            found = np.flatnonzero(totals[:, dim])
            means = totals[found, :dim] / totals[found, dim:]
            if not whole or np.array_equal(found, cids) and (((means - centres) ** 2).sum(axis=1) < 1e-20).all():
                return totals.ravel()
            centres, cids = means, found

    @F.pandas_udf("array<double>")
    def sums(x: pd.Series, w: pd.Series, centres: pd.Series, cids: pd.Series, whole: pd.Series) -> pd.Series:
        blocks = zip(x, w, centres, cids, whole)
        return pd.Series([_settle(x.reshape(-1, dim), w, at.reshape(-1, dim), cids, all_) for x, w, at, cids, all_ in blocks], dtype=object)

    return sums("x", "w", F.flatten("centres.centre"), F.col("centres.cid"), F.col("whole"))


def _means(dim: int, k: int):
    """The mean of each centre's vectors from the ``sums`` of blocks, as an aggregate: ``cid, centre`` of all that have any."""
    total = [[f"sum(sums[{c * (dim + 1) + i}])" for i in range(dim + 1)] for c in range(k)]
    means = [", ".join(f"{part} / nullif({parts[dim]}, 0)" for part in parts[:dim]) for parts in total]
    found = ", ".join(f"struct({c} AS cid, array({means[c]}) AS centre)" for c in range(k))
    return F.expr(f"filter(array({found}), c -> c.centre[0] IS NOT NULL)")


def _settled():
    """Whether a round left all centres where they were, but for rounding."""
    close = F.zip_with("before", "centres", lambda a, b: (a["cid"] == b["cid"]) & (_sq_dist(a["centre"], b["centre"]) < 1e-20))
    return (F.size("before") == F.size("centres")) & F.forall(close, lambda same: same)


def kmeans_centres(vecs: DataFrame, dim: int, k: int, seed: int) -> DataFrame:
    """Each event's settled centres (``event_id, centres``) of the weighted vectors ``vecs(event_id, features, w)``.

    A job runs several rounds and writes the centres only, one row an event. Events whose centres
    stay where they are take no part in later rounds.
    """
    blocks = materialize(_blocks(vecs, k, seed))
    few = vecs.select("event_id").distinct().count() <= FEW_EVENTS
    centres, done = materialize(_seed_centres(blocks, dim, k, few)), None
    before, sums, means = F.any_value("centres").alias("before"), _sums(dim, k).alias("sums"), _means(dim, k).alias("centres")
    # Two rounds settle events of one block.
    for rounds in chain([2], repeat(ROUNDS)):
        for _ in range(rounds):
            own = _with_centres(blocks, centres.select("event_id", "centres"), few).select("event_id", "centres", sums)
            centres = own.groupBy("event_id").agg(before, means)
        centres = materialize(centres.select("event_id", "centres", _settled().alias("settled")))
        settled = centres.where("settled")
        done = settled if done is None else done.unionByName(settled)
        centres = centres.where("not settled")
        if centres.isEmpty():
            return done.select("event_id", "centres")


def kmeans_per_event(points: DataFrame, dim: int, k: int = 5, seed: int = 888) -> DataFrame:
    """Lloyd's k-means run separately for each event; adds ``group_no`` in 1..g (g <= k).

    ``points`` holds ``attendee_id, event_id, features`` (array<double> of ``dim``
    values). Attendees with the same vector always share a group, so the rounds
    run on each event's distinct vectors weighted by how many attendees share
    them. Seeding is k-means++ with seeded hashing. Centres stay in Spark, which broadcasts them only while they are
    few. Rounds repeat until no centre moves, so the result is a fixed
    point: every attendee is at least as near its own group's mean as any
    other's. Groups are numbered by their smallest attendee id.
    """
    base = points.select("attendee_id", "event_id", "features")
    vecs = materialize(base.groupBy("event_id", "features").agg(F.count(F.lit(1)).alias("w")))
    centres = kmeans_centres(vecs, dim, k, seed)
    labelled = _nearest(base, centres, dim, k).select("attendee_id", "event_id", "cid")
    return numbered_groups(materialize(labelled))


def numbered_groups(labelled: DataFrame) -> DataFrame:
    """``attendee_id, event_id, group_no`` from ``cid``, numbering each event's groups by their smallest attendee id."""
    first_ids = labelled.groupBy("event_id", "cid").agg(F.min("attendee_id").alias("_first"))
    numbered = first_ids.withColumn(
        "group_no", F.row_number().over(Window.partitionBy("event_id").orderBy("_first")).cast("int")
    )
    return labelled.join(numbered, ["event_id", "cid"]).select("attendee_id", "event_id", "group_no")


def pca_2d(points: DataFrame, dim: int) -> DataFrame:
    """Each point's projections ``x``, ``y`` on its event's first two principal axes, centred on the mean.

    Sums and cross-product sums per event are aggregated in Spark; only the
    per-event d x d matrices go through NumPy to find the axes, one small row
    per event. Signs are fixed by making each axis's largest entry positive.
    """
    # Defined here so that it ships to the Python workers by value.
    def _top_axes(batches):
        """For each event's sums, the mean and the covariance's two leading unit eigenvectors."""
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                n = float(r.n)
                s = np.asarray(r.s, dtype=float)
                ss = np.asarray(r.ss, dtype=float).reshape(len(s), len(s))
                mean = s / n
                cov = (ss - n * np.outer(mean, mean)) / max(n - 1.0, 1.0)
                vals, vecs = np.linalg.eigh(cov)
                order = np.argsort(vals)[::-1]
                axes = []
                for j in order[:2]:
                    v = vecs[:, j]
                    if v[np.argmax(np.abs(v))] < 0:
                        v = -v
                    axes.append(v.tolist())
                while len(axes) < 2:
                    axes.append([0.0] * len(s))
                rows.append((r.event_id, mean.tolist(), axes[0], axes[1]))
            yield pd.DataFrame(rows, columns=["event_id", "mean", "v1", "v2"])

    f = F.col("features")
    sums = points.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(f[i]) for i in range(dim)]).alias("s"),
        F.array(*[F.sum(f[i] * f[j]) for i in range(dim) for j in range(dim)]).alias("ss"),
    )
    axes = sums.mapInPandas(_top_axes, "event_id long, mean array<double>, v1 array<double>, v2 array<double>")
    joined = points.join(axes, "event_id")
    centred = F.zip_with(f, F.col("mean"), lambda a, b: a - b)
    return joined.select(
        *[c for c in points.columns], _dot(centred, F.col("v1")).alias("x"), _dot(centred, F.col("v2")).alias("y")
    )
