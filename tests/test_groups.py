"""Group splitting, company features, k-means and the 2-D map, checked against their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from convene.operators import clustering as C
from convene.operators import groups as G
from convene.plans import groups as PG


def _grouped(spark, sizes):
    rows, i = [], 0
    for g, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i, 1, g))
    return spark.createDataFrame(rows, "attendee_id long, event_id long, group_no int")


def _sizes(df):
    return {r.group_no: r.n for r in G.group_sizes(df).collect()}


@pytest.mark.parametrize("m,moved", [(1, 0), (2, 1), (3, 2), (4, 2), (5, 2), (6, 3), (7, 4)])
def test_split_moves_half_rounded_to_even(spark, m, moved):
    out = _sizes(G.split_group(_grouped(spark, {1: 2, 2: m, 3: 1}), 2))
    assert out.get(3, 0) == moved and out.get(2, 0) == m - moved and out[1] == 2 and out[4] == 1


def test_split_several_is_a_set(spark):
    base = _grouped(spark, {1: 5, 2: 4, 3: 3})
    want = {1: 3, 2: 2, 3: 4, 4: 1, 5: 2}
    assert _sizes(G.split_groups(base, [1, 3])) == want
    assert _sizes(G.split_groups(base, [3, 1, 3])) == want
    assert _sizes(G.split_groups(base, [])) == {1: 5, 2: 4, 3: 3}


def test_split_absent_label_still_shifts(spark):
    assert _sizes(G.split_groups(_grouped(spark, {1: 2, 3: 2}), [2])) == {1: 2, 4: 2}


def test_split_is_repeatable(spark):
    base = _grouped(spark, {1: 40})
    a = sorted(tuple(r) for r in G.split_group(base, 1).collect())
    b = sorted(tuple(r) for r in G.split_group(base.repartition(5), 1).collect())
    assert a == b


def _balanced_brute(sizes, max_size):
    labels = sorted(sizes)
    seq = [sizes[g] for g in labels]
    while max(seq) > max_size:
        i = max(range(len(seq)), key=lambda j: (seq[j], -j))
        m = seq[i]
        h = int(np.round(m / 2.0))
        seq[i:i + 1] = [m - h, h]
    return {i + 1: n for i, n in enumerate(seq)}


def test_balanced_splitting_matches_simulation(spark):
    sizes = {1: 100, 2: 7, 3: 31, 4: 13}
    df = spark.createDataFrame([(1, g, n) for g, n in sizes.items()], "event_id long, group_no int, n long")
    got = {r.group_no: r.n for r in G.balanced_sizes(df, 12).collect()}
    assert got == _balanced_brute(sizes, 12)


def test_balanced_splitting_on_tables(spark, sf001):
    att = G.stand_in_groups(spark.read.parquet(f"{sf001}/attendees.parquet"))
    sizes = {}
    for r in G.group_sizes(att).collect():
        sizes.setdefault(r.event_id, {})[r.group_no] = r.n
    got = {}
    for r in PG.balanced_group_splitting(spark, sf001).collect():
        got.setdefault(r.event_id, {})[r.group_no] = r.n
    assert got == {e: _balanced_brute(s, 12) for e, s in sizes.items()}


def _attendees(spark, companies):
    rows = [(i + 1, 1, c) + (0,) * 8 for i, c in enumerate(companies)]
    cols = ", ".join(f"{t} int" for t in [
        "topic_fraud", "topic_payments", "topic_identity", "topic_policy", "topic_machine_learning",
        "topic_chargebacks", "topic_compliance", "topic_online_risk"])
    return spark.createDataFrame(rows, f"attendee_id long, event_id long, company string, {cols}")


def test_company_count_counts_null_once(spark):
    r = G.company_count(_attendees(spark, ["A", "A", "B", None, None])).first()
    assert (r.n_attendees, r.n_companies) == (5, 3)


def test_company_spread_example(spark):
    out = G.company_spread(_attendees(spark, ["A", "A", "B", None, None])).collect()
    by = {}
    for r in out:
        by.setdefault(r.company, []).append(round(r.company_dissimilarity, 9))
    assert sorted(by["A"]) == [0.0, 0.1] and by["B"] == [0.0] and sorted(by[None]) == [0.0, 0.1]


def test_company_spread_laws_on_tables(spark, sf001):
    att = spark.read.parquet(f"{sf001}/attendees.parquet")
    n_c = {r.event_id: r.n_companies for r in G.company_count(att).collect()}
    uses = {}
    for r in G.company_spread(att).collect():
        label = int(round(r.company_dissimilarity / 0.1))
        assert 0 <= label < n_c[r.event_id]
        uses.setdefault((r.event_id, r.company), {}).setdefault(label, 0)
        uses[(r.event_id, r.company)][label] += 1
    for (event, _), counts in uses.items():
        m = sum(counts.values())
        lo, hi = m // n_c[event], -(-m // n_c[event])
        full = {lab: counts.get(lab, 0) for lab in range(n_c[event])}
        assert all(lo <= c <= hi for c in full.values())


def test_kmeans_finds_planted_groups(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    rows, i = [], 0
    for e in (1, 2):
        for c in centres:
            for _ in range(30):
                i += 1
                rows.append((i, e, [float(x) for x in c + rng.normal(0, 0.3, 2)]))
    pts = spark.createDataFrame(rows, "attendee_id long, event_id long, features array<double>")
    out = C.kmeans_per_event(pts, dim=2, k=3).collect()
    for e in (1, 2):
        labels = {}
        for r in out:
            if r.event_id == e:
                labels.setdefault(r.group_no, set()).add((r.attendee_id - 1) % 90 // 30)
        assert len(labels) == 3 and all(len(v) == 1 for v in labels.values())


def _fixed_point(rows):
    by_event = {}
    for aid, e, f, g in rows:
        by_event.setdefault(e, []).append((aid, np.asarray(f), g))
    for pts in by_event.values():
        groups = sorted({g for _, _, g in pts})
        means = {g: np.mean([f for _, f, gg in pts if gg == g], axis=0) for g in groups}
        firsts = [min(a for a, _, gg in pts if gg == g) for g in groups]
        assert groups == list(range(1, len(groups) + 1)) and firsts == sorted(firsts)
        for _, f, g in pts:
            own = np.sum((f - means[g]) ** 2)
            assert all(own <= np.sum((f - means[o]) ** 2) + 1e-9 for o in groups)


def test_discussion_groups_are_a_kmeans_fixed_point(spark, sf001):
    out = PG.discussion_groups(spark, sf001)
    feats = PG.attendee_feature_vectors(spark, sf001)
    rows = [(r.attendee_id, r.event_id, r.features, r.group_no) for r in feats.join(out, ["attendee_id", "event_id"]).collect()]
    assert len(rows) == spark.read.parquet(f"{sf001}/attendees.parquet").count()
    _fixed_point(rows)
    assert max(g for *_, g in rows) <= 5


def test_map_2d_matches_numpy(spark, sf001):
    out = PG.group_map_2d(spark, sf001)
    feats = {r.attendee_id: r.features for r in PG.attendee_feature_vectors(spark, sf001).collect()}
    by = {}
    for r in out.collect():
        by.setdefault(r.event_id, []).append((np.asarray(feats[r.attendee_id]), r.x, r.y))
    for pts in by.values():
        if len(pts) < 3:
            continue
        X = np.array([p[0] for p in pts])
        Xc = X - X.mean(axis=0)
        vals, vecs = np.linalg.eigh(np.cov(Xc.T))
        order = np.argsort(vals)[::-1]
        if np.isclose(vals[order[0]], vals[order[1]]) or np.isclose(vals[order[1]], vals[order[2]]):
            continue
        for j, col in ((0, 1), (1, 2)):
            want = Xc @ vecs[:, order[j]]
            got = np.array([p[col] for p in pts])
            assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
            assert abs(got.mean()) < 1e-9


def test_group_top_topics_flags_ties(spark):
    rows = [(1, 1, 1, 1), (2, 1, 1, 0), (3, 2, 0, 1), (4, 2, 1, 0)]
    df = spark.createDataFrame(rows, "attendee_id long, group_no int, topic_fraud int, topic_payments int").withColumn(
        "event_id", F.lit(1).cast("long")
    )
    top = {(r.group_no, r.topic): (r.pct, r.top_in_group, r.top_in_topic)
           for r in G.top_topics(G.topic_popularity(df, ["topic_fraud", "topic_payments"])).collect()}
    assert top[(1, "topic_fraud")] == (100.0, True, True)
    assert top[(1, "topic_payments")] == (50.0, False, True)
    assert top[(2, "topic_fraud")] == (50.0, True, False)
    assert top[(2, "topic_payments")] == (50.0, True, True)


def test_split_laws_on_tables(spark, sf001):
    before = {r.attendee_id: (r.event_id, r.group_no) for r in G.stand_in_groups(
        spark.read.parquet(f"{sf001}/attendees.parquet")).select("attendee_id", "event_id", "group_no").collect()}
    after = {r.attendee_id: r.group_no for r in PG.split_discussion_groups(spark, sf001).collect()}
    assert after.keys() == before.keys()
    split = {1, 3}
    moved = {}
    for aid, (event, old) in before.items():
        shift = sum(1 for s in split if s < old)
        new = after[aid]
        assert new - old - shift in ((0, 1) if old in split else (0,))
        moved.setdefault((event, old), [0, 0])
        moved[(event, old)][0] += 1
        moved[(event, old)][1] += new - old - shift
    for (event, old), (m, k) in moved.items():
        assert k == (int(np.round(m / 2.0)) if old in split else 0)
    again = {r.attendee_id: r.group_no for r in PG.split_discussion_groups(spark, sf001).collect()}
    assert again == after


def test_feature_vectors_on_tables(spark, sf001):
    att = {r.attendee_id: r for r in spark.read.parquet(f"{sf001}/attendees.parquet").collect()}
    spread = {r.attendee_id: r.company_dissimilarity for r in PG.company_spread_labels(spark, sf001).collect()}
    cols = ["topic_fraud", "topic_payments", "topic_identity", "topic_policy", "topic_machine_learning",
            "topic_chargebacks", "topic_compliance"]
    rows = PG.attendee_feature_vectors(spark, sf001).collect()
    assert len(rows) == len(att)
    for r in rows:
        a = att[r.attendee_id]
        assert r.features[:7] == [float(getattr(a, c)) for c in cols]
        assert r.features[7] == spread[r.attendee_id]


def test_discussion_group_mixing_counts(spark, sf001):
    out = {(r.event_id, r.group_no): (r.n, r.n_companies, r.max_same_company)
           for r in PG.discussion_group_mixing(spark, sf001).collect()}
    groups = {r.attendee_id: (r.event_id, r.group_no) for r in PG.discussion_groups(spark, sf001).collect()}
    members = {}
    for r in spark.read.parquet(f"{sf001}/attendees.parquet").collect():
        members.setdefault(groups[r.attendee_id], []).append(r.company)
    want = {}
    for key, companies in members.items():
        counts = {}
        for c in companies:
            counts[c] = counts.get(c, 0) + 1
        non_null = [n for c, n in counts.items() if c is not None]
        want[key] = (len(companies), len(counts), max(non_null) if non_null else 0)
    assert out == want


def test_events_of_many_blocks_are_grouped_like_whole_ones(spark, sf0001, monkeypatch):
    def groups():
        return sorted(tuple(r) for r in PG.discussion_groups(spark, sf0001).collect())

    whole = groups()
    monkeypatch.setattr(C, "BLOCK", 8)
    assert groups() == whole
