"""Jobs over the member export and the field catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators import members as M
from convene.operators.graph import address_clusters
from convene.plans._shared import DEFAULT_LIST, table, written
from convene.session import work_path
from convene.sources.tables import write_table


def load_member_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current member table: newest valid record per (list, member); rows with unknown status quarantined.

    Writes ``<out>/current`` and ``<out>/quarantine`` and returns the current table.
    """
    raw = table(spark, root, "list_members")
    out = out or work_path(spark, "member_export")
    write_table(M.invalid_status_rows(raw), f"{out}/quarantine")
    return written(spark, M.current_members(raw, valid_only=True), "members", f"{out}/current")


def load_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Field tag to display name per list, later definitions winning, with display-name clashes flagged."""
    return M.field_lookup(table(spark, root, "field_catalog"))


def active_member_roster(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """The master list of a mailing list: subscribed members with named fields, address lowercased."""
    return M.active_roster(table(spark, root, "list_members"), table(spark, root, "field_catalog"), list_id)


def roster_by_display_name(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """The master list under the names that people see: one column per field of the list's catalog, such as ``First Name``.

    Two fields of the list with one display name are an error, as one would hide the other.
    """
    members = table(spark, root, "list_members").where(F.col("list_id") == list_id)
    subscribed = M.current_members(members).where(F.col("status") == "subscribed")
    named = M.flatten_by_display_name(subscribed, table(spark, root, "field_catalog"), list_id)
    return M.conform_names(named.drop("list_id", "last_changed").withColumn("email_address", F.lower("email_address")))


def members_without_survey(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Subscribed members whose survey flag is not exactly 'yes'."""
    roster = active_member_roster(spark, root, list_id)
    return M.without_survey(roster).select(
        "member_id", "email_address", "first_name", "last_name", "company", "title", "topics_survey"
    )


def member_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Every current member's catalogued fields as (tag, display name, value), any status."""
    current = M.current_members(table(spark, root, "list_members"))
    return M.field_values(current, table(spark, root, "field_catalog"))


def member_fields_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Raw fields of the members named in the field update requests, any status."""
    current = M.current_members(table(spark, root, "list_members"))
    return M.fields_of(current, table(spark, root, "field_updates"))


def member_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current members per list and status."""
    return M.status_counts(M.current_members(table(spark, root, "list_members")))


def member_field_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """How completely each catalogued field is filled among each list's current members."""
    current = M.current_members(table(spark, root, "list_members"))
    return M.fill_rates(current, table(spark, root, "field_catalog"))


def member_email_conflicts(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Pairs of subscribed members where one's secondary address is the other's primary address."""
    return M.email_conflicts(active_member_roster(spark, root, list_id))


def member_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Member records of a list linked, directly or through others, by a shared address."""
    return address_clusters(M.current_members(table(spark, root, "list_members")))


def _classified_updates(spark: SparkSession, root: str):
    current = M.current_members(table(spark, root, "list_members"))
    requests = M.survey_update_requests(table(spark, root, "field_updates"))
    return current, M.classify_updates(requests, current)


def field_update_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Survey-flag update requests that must not be applied, with the first reason."""
    _, classified = _classified_updates(spark, root)
    return classified.where(F.col("reason").isNotNull()).select("update_id", "list_id", "member_id", "reason")


def member_field_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply valid survey-flag requests in bulk and write a new member snapshot.

    Rejected requests go to ``<out>/rejects``; the new snapshot to ``<out>/members``.
    The input snapshot is only read, never changed.
    """
    current, classified = _classified_updates(spark, root)
    out = out or work_path(spark, "member_update")
    rejects = classified.where(F.col("reason").isNotNull()).select("update_id", "list_id", "member_id", "reason")
    write_table(rejects, f"{out}/rejects")
    winners = M.winning_updates(classified.where(F.col("reason").isNull()))
    return written(spark, M.apply_field_updates(current, winners), "members", f"{out}/members")
