"""Streams that keep current tables up to date: orders, members, survey profiles, field updates, hourly tickets.

Each stream appends what a micro-batch brings, reduced and narrowed, to a change log; reading
takes the newest row per key over the log. So a batch costs what the batch holds, however long
the history is. Arrival order doesn't matter, and a batch replayed after a stop appends rows
that reading collapses. ``compact`` writes the newest rows as a base from which later reads start.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.functions import title_parts
from convene.operators import members as M
from convene.operators import orders as O
from convene.operators import reminders as R
from convene.operators import survey as S
from convene.operators.common import latest_per_key
from convene.sources.schemas import SCHEMAS
from convene.sources.tables import read_stream
from convene.streaming import snapshots


@dataclass(frozen=True)
class ChangeLog:
    """What a stream keeps of the export ``source``: ``narrow`` its rows, then only the ``newest`` of them."""

    source: str
    narrow: Callable[[DataFrame], DataFrame]
    newest: Callable[[DataFrame], DataFrame]


def hour_of(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600))


def order_tickets(orders: DataFrame) -> DataFrame:
    """Each order version with its hour and the (label, event, tickets) of its well-formed lines."""

    def ticket(line: Column) -> Column:
        parts = title_parts(line["product_title"])
        return F.struct(
            parts["date_label"].alias("date_label"), parts["event_name"].alias("event_name"),
            F.coalesce(line["quantity"], F.lit(0)).alias("tickets"),
        )

    sold = F.filter(F.transform("lines", ticket), lambda t: t["date_label"].isNotNull())
    return orders.select("order_id", "updated_at", hour_of(F.col("processed_at")).alias("window_start"), sold.alias("sold"))


def hourly_counts(tickets: DataFrame) -> DataFrame:
    """Per (event, hour of order time): orders with a line for the event and their tickets."""
    keys = ["date_label", "event_name", "window_start"]
    lines = tickets.select("order_id", "window_start", F.inline("sold"))
    per_order = lines.groupBy(*keys, "order_id").agg(F.sum("tickets").alias("tickets"))
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("tickets").cast("long").alias("tickets")
    )


def _survey_requests(updates: DataFrame) -> DataFrame:
    return M.survey_update_requests(updates).select("update_id", *M.MEMBER_KEY, "tag", "value", "requested_at")


ORDERS = ChangeLog("ticket_orders", lambda rows: rows, O.current_orders)
MEMBERS = ChangeLog("list_members", lambda rows: rows, M.current_members)
PROFILES = ChangeLog("survey_responses", S.typed_rows, S.latest_responses)
FIELD_UPDATES = ChangeLog("field_updates", _survey_requests, lambda rows: rows.dropDuplicates(["update_id"]))
TICKETS = ChangeLog(
    "ticket_orders", order_tickets, lambda rows: latest_per_key(rows, ["order_id"], [F.col("updated_at").desc()])
)
FIRST_PURCHASES = ChangeLog("ticket_orders", R.purchases, R.first_purchases)
FIRST_ANSWERS = ChangeLog("survey_responses", R.answers, R.first_answers)


def follow(
    spark: SparkSession, log: ChangeLog, source: str, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append everything new at ``source`` to the change log at ``root``, then stop.

    ``checkpoint`` remembers what was read, so the next call goes on from there.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        snapshots.commit(log.newest(log.narrow(batch)), f"{root}/changes", batch_id)

    stream = read_stream(spark, snapshots.stream_path(spark, source), log.source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def current(spark: SparkSession, log: ChangeLog, root: str) -> DataFrame:
    """The newest rows of the change log at ``root``: its latest base and the batches after it."""
    bases = snapshots.versions(spark, f"{root}/base")
    covered = bases[-1][0] if bases else -1
    paths = [path for batch_id, path in snapshots.versions(spark, f"{root}/changes") if batch_id > covered]
    schema = log.newest(log.narrow(spark.createDataFrame([], SCHEMAS[log.source]))).schema
    paths += [path for _, path in bases[-1:]]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return log.newest(rows)


def compact(spark: SparkSession, log: ChangeLog, root: str) -> str | None:
    """Write the newest rows as a base covering every batch so far; returns its folder.

    Later reads start from it. Earlier folders are left in place.
    """
    changes = snapshots.versions(spark, f"{root}/changes")
    return snapshots.commit(current(spark, log, root), f"{root}/base", changes[-1][0]) if changes else None


def order_ingest_upsert(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream order deliveries into the current order table; the latest ``updated_at`` wins per order.

    Writes the table under ``<root>/base`` at the end of the run and returns it.
    """
    follow(spark, ORDERS, source, root, checkpoint, max_files_per_trigger)
    compact(spark, ORDERS, root)
    return current(spark, ORDERS, root)


def member_snapshot_merge(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream member records into the current member table; the latest ``last_changed`` wins per member.

    Writes the table under ``<root>/base`` at the end of the run and returns it.
    """
    follow(spark, MEMBERS, source, root, checkpoint, max_files_per_trigger)
    compact(spark, MEMBERS, root)
    return current(spark, MEMBERS, root)


def survey_stream_latest(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream survey responses into each person's latest profile, late imported rows included."""
    follow(spark, PROFILES, source, root, checkpoint, max_files_per_trigger)
    return S.latest_profiles(current(spark, PROFILES, root))


def field_update_stream_apply(
    spark: SparkSession, source: str, members: DataFrame, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream survey-flag requests and return the member table with the winning ones applied.

    Whether a member exists is checked on reading. So a request that comes before its
    member waits in the log and takes effect once ``members`` has the member. Every run writes the
    member table to a new folder under ``<root>/members`` and the requests that can't be applied under ``<root>/rejects``.
    """
    follow(spark, FIELD_UPDATES, source, root, checkpoint, max_files_per_trigger)
    compact(spark, FIELD_UPDATES, root)
    known = M.current_members(members)
    requests = M.classify_updates(current(spark, FIELD_UPDATES, root), known)
    updated = M.apply_field_updates(known, M.winning_updates(requests.where(F.col("reason").isNull())))
    run = max((number for number, _ in snapshots.versions(spark, f"{root}/members")), default=-1) + 1
    snapshots.commit(field_update_stream_rejects(spark, members, root), f"{root}/rejects", run)
    return spark.read.schema(updated.schema).parquet(snapshots.commit(updated, f"{root}/members", run))


def field_update_stream_rejects(spark: SparkSession, members: DataFrame, root: str) -> DataFrame:
    """The streamed requests that can't be applied to ``members``, each with the first reason."""
    requests = M.classify_updates(current(spark, FIELD_UPDATES, root), M.current_members(members))
    return requests.where(F.col("reason").isNotNull()).select("update_id", *M.MEMBER_KEY, "reason")


def order_stream_hourly_counts(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream orders into tickets per event and hour of order time, revised as orders are re-delivered or late."""
    follow(spark, TICKETS, source, root, checkpoint, max_files_per_trigger)
    return hourly_counts(current(spark, TICKETS, root))


def survey_reminder_stream(
    spark: SparkSession, orders: str, responses: str, members: DataFrame, root: str, checkpoint: str,
    until: datetime.datetime | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream orders and survey answers into reminders for members who bought a ticket but did not answer in time.

    Every run writes all reminders due by ``until`` (default: all) to a new folder under ``<root>/outbox`` and returns
    them. An earlier order or answer that arrives late revises them. Senders skip the members they have already reminded.
    """
    for log, source, name in ((FIRST_PURCHASES, orders, "purchases"), (FIRST_ANSWERS, responses, "answers")):
        follow(spark, log, source, f"{root}/{name}", f"{checkpoint}/{name}", max_files_per_trigger)
        compact(spark, log, f"{root}/{name}")
    bought, answered = current(spark, FIRST_PURCHASES, f"{root}/purchases"), current(spark, FIRST_ANSWERS, f"{root}/answers")
    due = R.reminders(members, bought, answered, until)
    run = max((number for number, _ in snapshots.versions(spark, f"{root}/outbox")), default=-1) + 1
    return spark.read.schema(due.schema).parquet(snapshots.commit(due, f"{root}/outbox", run))
