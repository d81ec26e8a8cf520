"""Reminders to answer the interest survey, due some days after a member's first ticket purchase.

Orders and answers are reduced to the earliest of each person. Earliest times of parts give
those of the whole, so late and repeated rows change a reminder only if they are earlier than what was known.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.operators import members as M
from convene.operators.orders import list_of
from convene.operators.survey import typed_rows

#: Hours between a member's first purchase and the reminder.
WAIT_HOURS = 72


def purchases(orders: DataFrame) -> DataFrame:
    """``list_id, email_address, ordered_at`` of every delivered order, with the address in lower case."""
    return orders.select(
        list_of(F.col("store_id")).alias("list_id"),
        F.lower("customer.email_address").alias("email_address"),
        F.col("processed_at").alias("ordered_at"),
    ).where("list_id is not null and email_address <> '' and ordered_at is not null")


def first_purchases(bought: DataFrame) -> DataFrame:
    """The earliest of ``purchases`` for each list and address."""
    return bought.groupBy("list_id", "email_address").agg(F.min("ordered_at").alias("ordered_at"))


def answers(responses: DataFrame) -> DataFrame:
    """``email_address, answered_at, undated`` of every response; ``undated`` marks times that can't be read."""
    return typed_rows(responses).select(
        F.lower("email_address").alias("email_address"),
        F.col("submitted_ts").alias("answered_at"),
        F.col("submitted_ts").isNull().alias("undated"),
    ).where("email_address <> ''")


def first_answers(given: DataFrame) -> DataFrame:
    """The earliest of ``answers`` for each address, and whether any is undated."""
    return given.groupBy("email_address").agg(F.min("answered_at").alias("answered_at"), F.bool_or("undated").alias("undated"))


def reminders(
    members: DataFrame, bought: DataFrame, answered: DataFrame, until: datetime.datetime | None = None
) -> DataFrame:
    """Subscribed members without a survey flag who had not answered ``WAIT_HOURS`` after their first purchase.

    ``bought`` and ``answered`` come from ``first_purchases`` and ``first_answers``. An undated answer counts as
    early enough. With ``until``, reminders due later are left out. One row per list and member.
    """
    current = M.current_members(members).where(F.col("status") == "subscribed")
    owing = current.where(~F.col("merge_fields")[M.SURVEY_TAG].eqNullSafe("yes"))
    buyers = owing.select("list_id", "member_id", F.lower("email_address").alias("email_address")).join(
        bought, ["list_id", "email_address"]
    )
    due = buyers.withColumn("due_at", F.col("ordered_at") + F.make_dt_interval(hours=F.lit(WAIT_HOURS)))
    if until:
        due = due.where(F.col("due_at") <= F.lit(until))
    in_time = F.coalesce(F.col("undated") | (F.col("answered_at") <= F.col("due_at")), F.lit(False))
    return due.join(answered, "email_address", "left").where(~in_time).select(
        "list_id", "member_id", "email_address", "ordered_at", "due_at"
    )
