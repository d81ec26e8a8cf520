"""Jobs over the event schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators import events as E
from convene.operators import orders as O
from convene.plans._shared import table, written
from convene.plans.identity import guests_by_list
from convene.plans.orders import member_order_lines
from convene.session import work_path
from convene.sources.tables import write_table


def event_date_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each scheduled event with its ticket-store date label; events with invalid dates are reported.

    Invalid events are written to ``<out>/invalid``; the labelled table to ``<out>/events``.
    """
    labelled = E.event_labels(table(spark, root, "event_schedule")).select(
        "event_id", "event_date", "event_name", "valid", "date_label"
    )
    out = out or work_path(spark, "event_labels")
    write_table(labelled.where(~F.col("valid")), f"{out}/invalid")
    return written(spark, labelled, "events", f"{out}/events")


def date_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Date labels shared by valid events on different dates, which ticket titles cannot tell apart."""
    return E.label_collisions(E.event_labels(table(spark, root, "event_schedule")))


def event_capacity_use(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sold against capacity for each valid scheduled event."""
    labelled = E.event_labels(table(spark, root, "event_schedule"))
    current = O.current_orders(table(spark, root, "ticket_orders"))
    lines = O.order_lines(current, keep=("store_id",))
    return E.capacity_use(labelled, lines)


def event_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled event, how many members held tickets, came, stayed away or came without one."""
    labelled = E.event_labels(table(spark, root, "event_schedule"))
    tickets = member_order_lines(spark, root).where(F.col("date_label").isNotNull())
    guests = guests_by_list(spark, root).where(F.col("checked_in") & F.col("member_id").isNotNull())
    return E.turnout(labelled, tickets, guests.select("event_id", "member_id"))
