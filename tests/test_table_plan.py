"""Seating, name suggestions and the comparison of group settings, checked against their rules."""

import random
from collections import Counter, defaultdict

import pytest

from convene.operators import groups as G
from convene.operators import identity as I


def _final_sizes(size, most):
    """Sizes after splitting a group again and again: those who stay come first."""
    if size <= most:
        return [size]
    moving = round(size / 2)  # Python rounds halves to even
    return _final_sizes(size - moving, most) + _final_sizes(moving, most)


@pytest.mark.parametrize("most", [1, 5, 12])
def test_every_table_fits_and_follows_from_the_group_sizes(spark, most):
    sizes = {(1, 1): 13, (1, 2): 3, (1, 3): 50, (2, 1): 12, (2, 2): 27}
    people = [(e, g) for (e, g), n in sizes.items() for _ in range(n)]
    grouped = spark.createDataFrame([(i, e, g) for i, (e, g) in enumerate(people)], "attendee_id long, event_id long, group_no int")
    rows = G.split_to_size(grouped, most).collect()
    assert sorted(r.attendee_id for r in rows) == list(range(len(people)))
    assert all(people[r.attendee_id] == (r.event_id, r.learned_group) for r in rows)
    for event in (1, 2):
        tables = Counter(r.group_no for r in rows if r.event_id == event)
        want = [n for (e, _), size in sorted(sizes.items()) if e == event for n in _final_sizes(size, most)]
        assert [tables[i + 1] for i in range(len(tables))] == want
        learned = defaultdict(set)
        for r in rows:
            if r.event_id == event:
                learned[r.group_no].add(r.learned_group)
        order = [learned[i + 1] for i in range(len(tables))]
        assert all(len(groups) == 1 for groups in order)
        assert [min(g) for g in order] == sorted(min(g) for g in order)


def test_a_large_group_is_split_in_no_more_tasks(spark):
    sc = spark.sparkContext

    def most_tasks(size):
        sc.setJobGroup(f"split {size}", "")
        sizes = spark.createDataFrame([(1, 1, size)], "event_id long, group_no int, n long")
        assert sorted(r.n for r in G.balanced_sizes(sizes, 12).collect()) == sorted(_final_sizes(size, 12))
        tracker = sc.statusTracker()
        stages = [i for job in tracker.getJobIdsForGroup(f"split {size}") for i in tracker.getJobInfo(job).stageIds]
        sc.setLocalProperty("spark.jobGroup.id", None)
        return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    assert most_tasks(3000) <= most_tasks(30)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_names_equal_comparing_everyone(spark, most):
    rng = random.Random(most)
    name = lambda: "".join(rng.choice("abÅ") for _ in range(rng.randint(1, 5)))
    members = [(f"m{i:03d}", name(), name()) for i in range(150)] + [("m900", None, "a"), ("m901", "", "b")]
    guests = [(i, name().upper(), name()) for i in range(60)] + [(100, None, "a"), (101, "a", ""), (102, "x" * 3000, "y")]
    master = spark.createDataFrame(members, "member_id string, f string, l string").selectExpr(
        "member_id", "nullif(lower(f), '') AS k_first", "nullif(lower(l), '') AS k_last"
    )
    asked = spark.createDataFrame(guests, "guest_row_id long, first_name string, last_name string")
    got = {(r.guest_row_id, r.member_id, r.distance, r.n_candidates) for r in I.similar_names(asked, master, most).collect()}
    want = set()
    for id_, first, last in guests:
        near = [(_edits(f"{first} {last}".lower(), f"{f} {l}".lower()), m) for m, f, l in members if first and last and f and l]
        near = [pair for pair in near if pair[0] <= most]
        if near:
            least = min(near)[0]
            want.add((id_, min(near)[1], least, sum(d == least for d, _ in near)))
    assert got == want


def test_grouping_quality_on_hand_worked_rows(spark):
    rows = [(1, 1, "A", 1), (1, 1, "A", 1), (1, 2, "A", 0), (1, 2, None, 1), (2, 1, "B", 0)]
    grouped = spark.createDataFrame(rows, "event_id long, group_no int, company string, topic_x int")
    one, two = sorted(G.grouping_quality(grouped, ["topic_x"], ["event_id"]).collect())
    # Event 1: one group agrees fully, in the other half of the draws agree; one of three colleague pairs is together.
    assert tuple(one)[:4] == (1, 2, 2, 2)
    assert one.shared_interest == pytest.approx(0.75) and one.colleagues_together == pytest.approx(1 / 3)
    assert tuple(two) == (2, 1, 1, 1, 1.0, None)
