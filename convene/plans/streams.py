"""Streaming jobs run over a folder of tables: each streams one export to the end and returns the result.

Progress and snapshots go to a new folder under the session's checkpoint
folder; to resume a long-running job, call the ``convene.streaming.jobs``
functions with fixed paths instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.plans._shared import table
from convene.session import table_path, work_path
from convene.streaming import jobs


def _work(spark: SparkSession, name: str) -> str:
    return work_path(spark, name)


def order_ingest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order export into the current order table, latest version per order."""
    w = _work(spark, "order_ingest")
    return jobs.order_ingest_upsert(spark, table_path(root, "ticket_orders"), f"{w}/table", f"{w}/checkpoint")


def member_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the member export into the current member table, latest record per member."""
    w = _work(spark, "member_merge")
    return jobs.member_snapshot_merge(spark, table_path(root, "list_members"), f"{w}/table", f"{w}/checkpoint")


def survey_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream survey responses into each person's latest profile."""
    w = _work(spark, "survey_latest")
    return jobs.survey_stream_latest(spark, table_path(root, "survey_responses"), f"{w}/table", f"{w}/checkpoint")


def field_update_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """Stream survey-flag requests into the member table."""
    w = _work(spark, "field_update_stream")
    return jobs.field_update_stream_apply(
        spark, table_path(root, "field_updates"), table(spark, root, "list_members"), w, f"{w}/checkpoint"
    )


def order_stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream orders into hourly ticket counts per event, revised on re-delivery."""
    w = _work(spark, "hourly_counts")
    return jobs.order_stream_hourly_counts(spark, table_path(root, "ticket_orders"), w, f"{w}/checkpoint")


def survey_reminder_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream orders and survey answers into the outbox of survey reminders."""
    w = _work(spark, "survey_reminders")
    return jobs.survey_reminder_stream(
        spark, table_path(root, "ticket_orders"), table_path(root, "survey_responses"), table(spark, root, "list_members"),
        w, f"{w}/checkpoint",
    )
