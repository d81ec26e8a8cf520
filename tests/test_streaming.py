"""Streaming jobs give the batch result whatever the batching, arrival order and restarts."""

import datetime
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from convene.operators.reminders import reminders
from convene.plans import orders as PO
from convene.plans import survey as PS
from convene.plans.sql import sql_for
from convene.sources.schemas import SCHEMAS
from convene.streaming import jobs, snapshots
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows


def _split(spark, src, folder, parts, order_col):
    """Write the rows of ``src`` into ``parts`` files, newest rows first, to stress late arrivals."""
    df = spark.read.parquet(src).withColumn("_p", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, folder, upto):
    """Expose the first ``upto`` part folders to the stream by linking their files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_order_upsert_survives_restart(spark, sf001, scratch):
    paths = _split(spark, f"{sf001}/ticket_orders.parquet", f"{scratch}/parts", 4, "updated_at")
    inbox = f"{scratch}/inbox"
    _stage(paths, inbox, 2)
    jobs.order_ingest_upsert(spark, inbox, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    _stage(paths, inbox, 4)
    out = jobs.order_ingest_upsert(spark, inbox, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(spark_rows(out), spark_rows(PO.load_order_export(spark, sf001, out=f"{scratch}/batch")))


def test_hourly_counts_revise_on_redelivery(spark, sf001, scratch):
    paths = _split(spark, f"{sf001}/ticket_orders.parquet", f"{scratch}/parts", 3, "updated_at")
    inbox = f"{scratch}/inbox"
    _stage(paths, inbox, 1)
    jobs.order_stream_hourly_counts(spark, inbox, f"{scratch}/w", f"{scratch}/ck", max_files_per_trigger=1)
    _stage(paths, inbox, 3)
    out = jobs.order_stream_hourly_counts(spark, inbox, f"{scratch}/w", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(spark_rows(out), duckdb_rows(sql_for("order_stream_hourly_counts"), sf001))


def test_survey_latest_with_late_imports(spark, sf001, scratch):
    paths = _split(spark, f"{sf001}/survey_responses.parquet", f"{scratch}/parts", 3, "row_id")
    inbox = f"{scratch}/inbox"
    _stage(paths, inbox, 2)
    jobs.survey_stream_latest(spark, inbox, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    _stage(paths, inbox, 3)
    out = jobs.survey_stream_latest(spark, inbox, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(spark_rows(out), spark_rows(PS.latest_survey_profiles(spark, sf001)))


def test_field_updates_stream_equals_bulk(spark, sf001, scratch):
    from convene.plans import members as PM

    paths = _split(spark, f"{sf001}/field_updates.parquet", f"{scratch}/parts", 3, "requested_at")
    inbox = f"{scratch}/inbox"
    _stage(paths, inbox, 2)
    members = spark.read.parquet(f"{sf001}/list_members.parquet")
    jobs.field_update_stream_apply(spark, inbox, members, f"{scratch}/w", f"{scratch}/ck", max_files_per_trigger=1)
    _stage(paths, inbox, 3)
    out = jobs.field_update_stream_apply(spark, inbox, members, f"{scratch}/w", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(spark_rows(out), spark_rows(PM.member_field_update(spark, sf001, out=f"{scratch}/bulk")))
    rejects = spark.read.parquet(f"{scratch}/bulk/rejects")
    streamed = jobs.field_update_stream_rejects(spark, members, f"{scratch}/w")
    assert_same_rows(spark_rows(streamed), spark_rows(rejects))


def _run(spark, log, *paths):
    jobs.follow(spark, log, *paths, max_files_per_trigger=1)


LOGS = {
    "orders": (jobs.ORDERS, "updated_at"),
    "members": (jobs.MEMBERS, "last_changed"),
    "profiles": (jobs.PROFILES, "row_id"),
    "field updates": (jobs.FIELD_UPDATES, "requested_at"),
    "tickets": (jobs.TICKETS, "updated_at"),
    "first purchases": (jobs.FIRST_PURCHASES, "processed_at"),
    "first answers": (jobs.FIRST_ANSWERS, "row_id"),
}


@pytest.mark.parametrize("name", LOGS)
def test_stopped_in_a_batch_compacted_and_resumed(spark, sf0001, scratch, monkeypatch, name):
    log, order = LOGS[name]
    paths = _split(spark, f"{sf0001}/{log.source}.parquet", f"{scratch}/parts", 4, order)
    where = f"{scratch}/inbox", f"{scratch}/log", f"{scratch}/ck"
    _stage(paths, where[0], 2)
    commit, calls = snapshots.commit, []

    def stop_after_writing(df, root, batch_id):
        calls.append(commit(df, root, batch_id))
        if len(calls) == 2:
            raise RuntimeError("stopped before the batch was done")
        return calls[-1]

    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "commit", stop_after_writing)
        with pytest.raises(StreamingQueryException):
            _run(spark, log, *where)
    _run(spark, log, *where)
    assert [batch_id for batch_id, _ in snapshots.versions(spark, f"{where[1]}/changes")] == [0, 1, 1]
    assert jobs.compact(spark, log, where[1])
    _stage(paths, where[0], 4)
    _run(spark, log, *where)
    whole = log.newest(log.narrow(spark.read.schema(SCHEMAS[log.source]).parquet(f"{sf0001}/{log.source}.parquet")))
    assert_same_rows(spark_rows(jobs.current(spark, log, where[1])), spark_rows(whole))


def test_update_waits_for_its_member(spark, scratch):
    day = datetime.datetime(2020, 1, 1)
    update = [(1, "L", "late", "TOPICSSURV", "yes", day)]
    spark.createDataFrame(update, SCHEMAS["field_updates"]).write.parquet(f"{scratch}/inbox")
    paths = f"{scratch}/log", f"{scratch}/ck"
    early = [("known", "L", "k@x.test", "subscribed", {"TOPICSSURV": "no"}, day)]
    late = [*early, ("late", "L", "l@x.test", "subscribed", {}, day)]
    members = [spark.createDataFrame(rows, SCHEMAS["list_members"]) for rows in (early, late)]
    jobs.field_update_stream_apply(spark, f"{scratch}/inbox", members[0], *paths)
    assert [r.reason for r in jobs.field_update_stream_rejects(spark, members[0], paths[0]).collect()] == ["unknown_member"]
    out = jobs.field_update_stream_apply(spark, f"{scratch}/inbox", members[1], *paths)
    assert {r.member_id: r.merge_fields for r in out.collect()} == {
        "known": {"TOPICSSURV": "no"}, "late": {"TOPICSSURV": "yes"}
    }
    assert jobs.field_update_stream_rejects(spark, members[1], paths[0]).count() == 0


def test_reminders_are_revised_by_late_rows(spark, sf001, scratch):
    orders = _split(spark, f"{sf001}/ticket_orders.parquet", f"{scratch}/orders", 3, "processed_at")
    given = _split(spark, f"{sf001}/survey_responses.parquet", f"{scratch}/responses", 3, "row_id")
    members = spark.read.parquet(f"{sf001}/list_members.parquet")

    def run(upto):
        _stage(orders, f"{scratch}/in/orders", upto)
        _stage(given, f"{scratch}/in/responses", upto)
        return jobs.survey_reminder_stream(
            spark, f"{scratch}/in/orders", f"{scratch}/in/responses", members, f"{scratch}/w", f"{scratch}/ck"
        )

    early = spark_rows(run(1))
    whole = run(3)
    want = duckdb_rows(sql_for("survey_reminder_stream"), sf001)
    assert_same_rows(spark_rows(whole), want)
    assert early != spark_rows(whole)
    assert [number for number, _ in snapshots.versions(spark, f"{scratch}/w/outbox")] == [0, 1]


def test_who_is_reminded_and_when(spark):
    first = datetime.datetime(2020, 1, 1, 12)
    due = first + datetime.timedelta(hours=72)
    late = due + datetime.timedelta(seconds=1)
    # Made up for the test: one member for each case.
    cases = {"none": None, "in_time": (due, False), "late": (late, False), "undated": (None, True), "both": (late, True)}
    members = [(name, "L", f"{name}@X.test", "subscribed", {}, first) for name in cases]
    members += [("flagged", "L", "none@x.test", "subscribed", {"TOPICSSURV": "yes"}, first), ("other", "M", "none@x.test", "subscribed", {}, first)]
    bought = [("L", f"{name}@x.test", first) for name in cases]
    answered = [(f"{name}@x.test", *answer) for name, answer in cases.items() if answer]
    tables = (
        spark.createDataFrame(members, SCHEMAS["list_members"]),
        spark.createDataFrame(bought, "list_id string, email_address string, ordered_at timestamp"),
        spark.createDataFrame(answered, "email_address string, answered_at timestamp, undated boolean"),
    )
    assert {(r.member_id, r.due_at) for r in reminders(*tables).collect()} == {("none", due), ("late", due)}
    assert reminders(*tables, until=first).count() == 0
