"""Jobs that prepare outgoing requests: document grants and member field updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.functions import match_key
from convene.operators import members as M
from convene.operators import sharing as G
from convene.plans._shared import (
    DEFAULT_EVENT_DATE, DEFAULT_EVENT_NAME, DEFAULT_LIST, DEFAULT_ROLE, DEFAULT_SURVEY_FILE, table, written,
)
from convene.plans.orders import ticket_holders_without_survey


def document_share_grants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the grant outbox: one grant per valid share request; invalid roles never reach it."""
    classified = G.classify_requests(table(spark, root, "share_requests"))
    return written(spark, G.grants(classified.where(F.col("reason").isNull())), "grants", out)


def share_request_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Share requests that must not be sent, with the reason."""
    classified = G.classify_requests(table(spark, root, "share_requests"))
    return classified.where(F.col("reason").isNotNull()).select(
        "request_id", "file_id", "email_address", "role", "reason"
    )


def survey_invitation_grants(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, event_date: str = DEFAULT_EVENT_DATE,
    event_name: str = DEFAULT_EVENT_NAME, file_id: str = DEFAULT_SURVEY_FILE, role: str = DEFAULT_ROLE,
    out: str | None = None,
) -> DataFrame:
    """Share the survey with every ticket holder of an event who still owes it; writes the outbox."""
    owing = ticket_holders_without_survey(spark, root, list_id, event_date, event_name)
    return written(spark, G.grants_for(owing, file_id, role), "survey_grants", out)


def survey_status_sync(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, out: str | None = None) -> DataFrame:
    """Update requests marking as surveyed the subscribed members who answered but are not flagged 'yes'.

    Writes the requests in the shape the member-field update job reads.
    """
    members = M.current_members(table(spark, root, "list_members").where(F.col("list_id") == list_id))
    sub = members.where(F.col("status") == "subscribed")
    flag = F.col("merge_fields")[M.SURVEY_TAG]
    pending = sub.where(~flag.eqNullSafe("yes")).select("list_id", "member_id", match_key("email_address").alias("_key"))
    answered = (
        table(spark, root, "survey_responses").select(match_key("email_address").alias("_key")).where(F.col("_key").isNotNull())
    )
    synced = pending.join(answered, "_key", "left_semi").select(
        "list_id", "member_id", F.lit(M.SURVEY_TAG).alias("tag"), F.lit("yes").alias("value")
    )
    return written(spark, synced, "survey_sync", out)
