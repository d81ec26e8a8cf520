"""Seating for several rounds: everyone has a seat, and no exchange of two people lowers the repeats."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from convene.operators.seating import seat_rounds, seating_rounds


def _repeats(seatings):
    """All pairs that share a table in a round and did so in an earlier one, counted for both."""
    met, repeats = set(), 0
    for tables in seatings:
        pairs = {(a, b) for a, b in itertools.combinations(range(len(tables)), 2) if tables[a] == tables[b]}
        repeats += 2 * len(pairs & met)
        met |= pairs
    return repeats


@pytest.mark.parametrize("sizes", [[1], [5], [1, 1], [4, 3], [3, 3, 3], [6, 5, 2, 1], [7, 7, 6], [4, 4, 4, 4, 3]])
def test_no_exchange_lowers_the_repeats(sizes):
    first = np.repeat(np.arange(len(sizes)), sizes)
    seatings = seat_rounds(first)
    least = _repeats(seatings)
    assert all(sorted(tables) == sorted(first) for tables in seatings) and (seatings[0] == first).all()
    for number, (a, b) in itertools.product((1, 2), itertools.combinations(range(len(first)), 2)):
        changed = [tables.copy() for tables in seatings]
        changed[number][[a, b]] = changed[number][[b, a]]
        assert _repeats(changed) >= least


def test_big_events_are_seated_in_blocks_without_repeats(spark):
    # Event 1 has 300 tables of 2 to 4 people, event 2 one table, and some people have no event.
    people = [(1, table) for table in range(1, 301) for _ in range(2 + table % 3)] + [(2, 1)] * 4 + [(None, 1), (None, 2)]
    rows = [(i, event, table) for i, (event, table) in enumerate(people)]
    schema = "attendee_id long, event_id long, group_no int"
    found = seating_rounds(spark.createDataFrame(rows, schema), 4).collect()
    again = seating_rounds(spark.createDataFrame(rows[::-1], schema).repartition(5), 4).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert Counter((r.round_no, r.attendee_id) for r in found) == Counter((n, i) for n in (1, 2, 3) for i in range(len(people)))
    assert all(r.event_id == people[r.attendee_id][0] for r in found)
    assert all(r.table_no == people[r.attendee_id][1] for r in found if r.round_no == 1)
    for number in (2, 3):
        assert Counter((r.event_id, r.table_no) for r in found if r.round_no == number) == Counter(people)
    seats = defaultdict(set)
    for r in found:
        seats[r.event_id, r.round_no, r.table_no].add(r.attendee_id)
    for r in found:
        known = set().union(*(s for (e, n, _), s in seats.items() if e == r.event_id and n < r.round_no and r.attendee_id in s))
        assert r.n_met_before == len((seats[r.event_id, r.round_no, r.table_no] & known) - {r.attendee_id})
        assert r.event_id != 1 or r.n_met_before == 0
