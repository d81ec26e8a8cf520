"""Jobs that load downloaded files into the current tables and set broken downloads aside.

Each writes its table to ``<out>/<table>`` and the unreadable files to ``<out>/unreadable``,
by default in a new folder in the shared checkpoint folder. Loading a file twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators import orders as O
from convene.plans._shared import table, written
from convene.session import work_path
from convene.sources import deliveries as D
from convene.sources.tables import write_table


def load_member_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current member table from delivered JSON pages: each member's latest record per mailing list."""
    out = out or work_path(spark, "member_files")
    pages = D.parse_pages(D.files_of(table(spark, root, "delivered_files"), "members"), "members", D.MEMBER_RECORD)
    write_table(D.unreadable_files(pages), f"{out}/unreadable")
    keys = {"list_id": F.col("source"), "member_id": F.col("record.id")}
    members = D.newest_records(pages, keys, "last_changed").select(
        "list_id", "member_id", "record.email_address", "record.status", "record.merge_fields", "last_changed"
    )
    return written(spark, members, "members", f"{out}/members")


def load_order_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current order table from delivered JSON pages: each order's latest version per ticket store."""
    out = out or work_path(spark, "order_files")
    pages = D.parse_pages(D.files_of(table(spark, root, "delivered_files"), "orders"), "orders", D.ORDER_RECORD)
    write_table(D.unreadable_files(pages), f"{out}/unreadable")
    keys = {"store_id": F.col("source"), "order_id": F.col("record.id")}
    orders = D.newest_records(pages, keys, "updated_at").select(
        "store_id", "order_id", "record.customer", "record.lines", F.col("record.currency_code").alias("currency"),
        "record.order_total", "updated_at",
    )
    return written(spark, orders, "orders", f"{out}/orders")


def survey_list_from_downloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From downloaded files to the members who hold a ticket and still owe the interest survey, for every event.

    Writes the current tables and their unreadable files under ``<out>/members``, ``<out>/orders`` and ``<out>/survey``, and
    the list of members to remind to ``<out>/reminders``, which is returned.
    """
    out = out or work_path(spark, "survey_list")
    members = load_member_files(spark, root, f"{out}/members")
    orders = load_order_files(spark, root, f"{out}/orders")
    answers = load_survey_files(spark, root, f"{out}/survey")
    return written(spark, O.owing_by_event(members, orders, answers), "reminders", f"{out}/reminders")


def load_survey_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Response table from delivered CSV sheets: every record of each sheet's latest readable download."""
    out = out or work_path(spark, "survey_files")
    sheets, unreadable = D.newest_sheets(D.files_of(table(spark, root, "delivered_files"), "survey"))
    write_table(unreadable, f"{out}/unreadable")
    return written(spark, D.sheet_records(sheets), "responses", f"{out}/responses")
