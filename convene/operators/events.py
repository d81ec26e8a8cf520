"""Scheduled events: date labels, label collisions and capacity use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.functions import date_label, parse_event_date
from convene.operators.common import materialize


def event_labels(schedule: DataFrame) -> DataFrame:
    """Each scheduled event with ``valid`` (a real yyyy-M-d date) and its ticket-store ``date_label``."""
    d = parse_event_date("event_date")
    return schedule.select(
        "event_id", "event_date", "event_name", "capacity", "store_id",
        d.isNotNull().alias("valid"), date_label(d).alias("date_label"), d.alias("_date"),
    )


def label_collisions(labelled: DataFrame) -> DataFrame:
    """Date labels held by valid events on at least two distinct calendar dates."""
    valid = labelled.where("valid")
    return (
        valid.groupBy("date_label")
        .agg(
            F.count_distinct("_date").alias("n_dates"),
            F.count(F.lit(1)).alias("n_events"),
            F.sort_array(F.collect_list("event_id")).alias("event_ids"),
        )
        .where(F.col("n_dates") >= 2)
    )


def suggestions(goes: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Upcoming events for each member, with a score: ``member_id, date_label, event_name, score``.

    ``goes(member_id, date_label, event_name)`` has one row per member and event, ``upcoming`` the events to suggest. A member's
    events are paired up only with upcoming ones, and every pair of events is counted before it meets members. The table of
    pairs is written first, so that Spark knows when it is small. A member's rows then stay in one place until they are added up.
    """
    event = ["date_label", "event_name"]
    sizes = goes.groupBy(*event).agg(F.count(F.lit(1)).alias("n"))
    next_one = [F.col(c).alias(f"next_{c}") for c in event]
    joining = goes.join(upcoming, event).select("member_id", *next_one)
    both = goes.join(joining, "member_id").groupBy(*event, *[f"next_{c}" for c in event]).agg(F.count(F.lit(1)).alias("both"))
    alike = both.join(sizes, event).join(sizes.select(*next_one, F.col("n").alias("next_n")), [f"next_{c}" for c in event])
    alike = alike.withColumn("alike", F.col("both") / F.sqrt(F.col("n") * F.col("next_n").cast("double")))
    # Each event is also paired with itself, which tells the events that a member goes to already.
    known = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"next_{c}") for c in event])
    alike = materialize(alike.select(*event, *[f"next_{c}" for c in event], "alike", known.alias("known")))
    scores = goes.repartition("member_id").join(alike, event).groupBy("member_id", *[f"next_{c}" for c in event]).agg(
        F.sum("alike").alias("score"), F.bool_or("known").alias("known")
    )
    return scores.where(~F.col("known")).drop("known").withColumnsRenamed({f"next_{c}": c for c in event})


def capacity_use(labelled: DataFrame, lines: DataFrame) -> DataFrame:
    """Tickets sold against capacity per valid event, lines matched on (store, date label, event name).

    Lines are summed per (store, label, name) before the join, so the join sees
    one row per distinct ticketed event rather than one per line.
    """
    keys = ["store_id", "date_label", "event_name"]
    sold = (
        lines.where(F.col("date_label").isNotNull())
        .groupBy(*keys)
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("tickets"))
    )
    valid = labelled.where("valid")
    same = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    events = valid.select("event_id", "capacity", *keys, (same > 1).alias("ambiguous"))
    joined = events.join(sold, keys, "left")
    tickets = F.coalesce(F.col("tickets"), F.lit(0).cast("long"))
    use = F.when(F.col("capacity").isNotNull() & (F.col("capacity") != 0), tickets / F.col("capacity"))
    return joined.select(
        "event_id", "date_label", "event_name", "capacity", tickets.alias("tickets"), use.alias("capacity_use"),
        "ambiguous",
    )


def turnout(labelled: DataFrame, tickets: DataFrame, present: DataFrame) -> DataFrame:
    """Per valid event: members who held tickets, came, did both, stayed away, or came without a ticket.

    ``tickets`` has ``store_id, date_label, event_name, member_id``; ``present`` has
    ``event_id, member_id``. Events sharing store, label and name each count the same tickets.
    """
    keys = ["store_id", "date_label", "event_name"]
    valid = labelled.where("valid")
    held = valid.select("event_id", *keys).join(tickets.select(*keys, "member_id").distinct(), keys)
    people = (
        held.select("event_id", "member_id", F.lit(1).alias("held"), F.lit(0).alias("came"))
        .union(present.select("event_id", "member_id", F.lit(0), F.lit(1)))
        .groupBy("event_id", "member_id")
        .agg(F.max("held").alias("held"), F.max("came").alias("came"))
    )
    counts = people.groupBy("event_id").agg(
        F.sum("held").alias("n_holders"), F.sum("came").alias("n_present"),
        F.sum(F.col("held") * F.col("came")).alias("n_both"),
    )
    joined = valid.select("event_id", "event_name").join(counts, "event_id", "left").na.fill(
        0, ["n_holders", "n_present", "n_both"]
    )
    return joined.select(
        "*", (F.col("n_holders") - F.col("n_both")).alias("n_no_show"),
        (F.col("n_present") - F.col("n_both")).alias("n_walk_in"),
    )
