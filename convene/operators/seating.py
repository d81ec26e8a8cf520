"""Seats for several rounds of table discussion, so that few people meet twice.

Round 1 is given. Later rounds start from a drawn seating, and two people change seats as long as
that lowers the number of repeated meetings. Big events are seated in blocks of neighbouring tables.
A block has so many people that some exchange always helps while anyone meets twice, so it ends without
repeats, and as people of different blocks never meet, the whole event does. Hence no task holds
more than a block, however large the event is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 3
#: Drawn seatings to start from; the result with the fewest repeats counts.
STARTS = 8


def _met(seatings: list[np.ndarray]) -> np.ndarray:
    """Who shares a table with whom in any of ``seatings``; nobody meets themselves."""
    met = np.zeros((len(seatings[0]),) * 2, bool)
    for tables in seatings:
        met |= tables[:, None] == tables
    np.fill_diagonal(met, False)
    return met


def _exchange(tables: np.ndarray, met: np.ndarray) -> bool:
    """Exchange seats in ``tables`` until no exchange of two lowers the meetings of people who have ``met``.

    Returns whether anyone moved.
    """
    people = np.arange(len(tables))
    known = met.astype(np.float32) @ (tables[:, None] == np.arange(tables.max() + 1)).astype(np.float32)
    moved = settled = False
    while not settled:
        settled = True
        for one in np.flatnonzero(known[people, tables]):
            # What each exchange with ``one`` adds; the two themselves stay apart.
            own = known[people, tables]
            added = known[one, tables] + known[:, tables[one]] - 2 * met[one] - own[one] - own
            added[tables == tables[one]] = 0
            other = int(added.argmin())
            if added[other] < 0:
                here, there = tables[one], tables[other]
                change = met[other].astype(np.float32) - met[one]
                known[:, here] += change
                known[:, there] -= change
                tables[one], tables[other] = there, here
                moved, settled = True, False
    return moved


def met_before(seatings: list[np.ndarray]) -> list[np.ndarray]:
    """For each round, how many companions everyone shared a table with in an earlier one."""
    counts = [np.zeros(len(seatings[0]), np.int64)]
    for number in range(1, len(seatings)):
        counts.append((_met(seatings[:number]) & _met(seatings[number : number + 1])).sum(axis=1))
    return counts


def seat_rounds(first: np.ndarray, rounds: int = ROUNDS, seed: int = 888) -> list[np.ndarray]:
    """The table of everyone in each round, from those of the first, numbered from 0.

    Tables keep their sizes. No exchange of two people within a later round lowers the number of repeats.
    """
    draw = np.random.default_rng(seed)
    best, fewest = [first], np.inf
    for _ in range(STARTS):
        seatings = [first, *(draw.permutation(first) for _ in range(rounds - 1))]
        moved = True
        while moved:
            moved = False
            for number in range(1, rounds):
                moved |= _exchange(seatings[number], _met(seatings[:number] + seatings[number + 1 :]))
        repeats = sum(int(counts.sum()) for counts in met_before(seatings))
        if repeats < fewest:
            best, fewest = seatings, repeats
        if not repeats:
            break
    return best


def seating_rounds(seated: DataFrame, max_size: int, rounds: int = ROUNDS) -> DataFrame:
    """Seats for ``rounds`` rounds from the first one's, ``seated(attendee_id, event_id, group_no)``.

    Returns ``event_id, round_no, attendee_id, table_no, n_met_before``. Tables are numbered from 1 and seat at most
    ``max_size``; in a big event most have to be at least half full, as groups are after ``split_to_size``. The result
    doesn't depend on the order of the rows. Attendees without an event are seated together.
    """
    # In other rounds, everyone meets fewer than (rounds - 1) * max_size people. So among 2 * (rounds - 1) * max_size ** 2
    # people there is one to exchange seats with who knows nobody at either table. Half-full tables of this number seat them.
    block = 4 * (rounds - 1) * max_size + 16
    tables = seated.groupBy("event_id").agg(F.max("group_no").alias("tables")).withColumnRenamed("event_id", "_event")
    placed = seated.select("attendee_id", "event_id", "group_no").join(tables, F.col("event_id").eqNullSafe(F.col("_event")))
    last = F.greatest(F.floor(F.col("tables") / block) - 1, F.lit(0))
    placed = placed.withColumn("block", F.least(F.floor((F.col("group_no") - 1) / block), last))

    def seat(people: pa.Table) -> pa.Table:
        people = people.sort_by([("group_no", "ascending"), ("attendee_id", "ascending")])
        numbers, first = np.unique(people["group_no"].to_numpy(), return_inverse=True)
        seatings = seat_rounds(first, rounds)
        return pa.concat_tables(
            pa.table(
                {
                    "event_id": people["event_id"],
                    "round_no": pa.array(np.full(len(first), number), pa.int32()),
                    "attendee_id": people["attendee_id"],
                    "table_no": pa.array(numbers[tables], pa.int32()),
                    "n_met_before": pa.array(counts, pa.int64()),
                }
            )
            for number, (tables, counts) in enumerate(zip(seatings, met_before(seatings), strict=True), 1)
        )

    schema = "event_id long, round_no int, attendee_id long, table_no int, n_met_before long"
    return placed.select("event_id", "block", "attendee_id", "group_no").groupBy("event_id", "block").applyInArrow(seat, schema)
