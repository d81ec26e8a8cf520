"""Jobs over the ticket-store order export."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.functions import date_label, match_key
from convene.operators import events as E
from convene.operators import identity as I
from convene.operators import members as M
from convene.operators import orders as O
from convene.operators.common import left_join_unique, materialize
from convene.plans._shared import (
    DEFAULT_EVENT_DATE, DEFAULT_EVENT_NAME, DEFAULT_LIST, audited, check_event_date, table, written,
)
from convene.session import work_path


def _current(spark: SparkSession, root: str) -> DataFrame:
    return O.current_orders(table(spark, root, "ticket_orders"))


def _store_orders(spark: SparkSession, root: str, list_id: str) -> DataFrame:
    return _current(spark, root).where(F.col("store_id") == O.store_of(list_id))


def load_order_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current order table: each order's latest delivered version, nested columns as stored."""
    return written(spark, _current(spark, root), "orders", out)


def order_lines_parsed(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of each current order with the title split into label, event name and ticket."""
    return O.order_lines(_current(spark, root))


def malformed_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine of current order lines whose title does not fit the label - name - ticket pattern."""
    return written(spark, O.malformed_lines(O.order_lines(_current(spark, root))), "malformed_lines", out)


def order_title_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per current order, the buyer's address as stored and all its titles in line order."""
    return O.order_titles(_current(spark, root))


def event_orders(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST,
    event_date: str = DEFAULT_EVENT_DATE, event_name: str = DEFAULT_EVENT_NAME,
) -> DataFrame:
    """Current orders of a list's store with a ticket for the event on ``event_date`` named ``event_name``."""
    check_event_date(event_date)
    label = date_label(F.to_date(F.lit(event_date), "yyyy-M-d"))
    matched = O.orders_for_event(_store_orders(spark, root, list_id), label, event_name)
    return O.order_titles(matched)


def ticket_holders_without_survey(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST,
    event_date: str = DEFAULT_EVENT_DATE, event_name: str = DEFAULT_EVENT_NAME, fold_case: bool = True,
) -> DataFrame:
    """Subscribed members holding a ticket for an event who have not completed the interest survey.

    The event's orders are matched to members on the lowercased address; buyers
    who are not such members drop out. One row per matching (order, member).
    With ``fold_case=False`` the buyer's address is compared as typed, so a
    buyer who typed capitals misses the (lowercased) member address.
    """
    key = F.lower("email_address") if fold_case else F.col("email_address")
    orders = event_orders(spark, root, list_id, event_date, event_name).withColumn("_key", key)
    roster = M.active_roster(table(spark, root, "list_members"), table(spark, root, "field_catalog"), list_id)
    owing = M.without_survey(roster).withColumnRenamed("email_address", "_key")
    joined = orders.join(owing, "_key", "inner")
    return joined.select(
        "order_id", "member_id", F.col("_key").alias("email_address"), "order_line_product_titles",
        "first_name", "last_name", "company", "title", "topics_survey",
    )


def event_ticket_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sold and revenue per event and ticket type from current orders' well-formed lines."""
    return O.ticket_type_counts(O.order_lines(_current(spark, root)))


def event_buyer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and distinct buyers per event found in product titles."""
    return O.event_buyer_counts(_current(spark, root))


def approx_buyers_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Exact orders and sketched distinct buyers per event, for dashboards over long histories."""
    return O.approx_event_buyers(_current(spark, root))


def approx_top_buyers(spark: SparkSession, root: str, min_share: float = 0.0045) -> DataFrame:
    """Buyers on a large share of current orders, such as box-office accounts."""
    return O.buyer_shares(_current(spark, root), min_share)


def approx_order_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tickets per order, per store."""
    return O.order_size_quantiles(_current(spark, root))


def _buyer_lines(spark: SparkSession, root: str, list_id: str, before: str | None = None) -> DataFrame:
    """Well-formed lines of a store's current orders (those before a UTC day, if given) with the buyer's lowercased address."""
    orders = _store_orders(spark, root, list_id).withColumn("email_address", F.lower("customer.email_address"))
    if before:
        midnight = datetime.datetime.fromisoformat(check_event_date(before)).replace(tzinfo=datetime.timezone.utc)
        orders = orders.where(F.col("processed_at") < F.timestamp_seconds(F.lit(int(midnight.timestamp()))))
    return O.order_lines(orders, keep=("email_address",)).where(F.col("date_label").isNotNull())


def _with_members(spark: SparkSession, root: str, list_id: str, buyers: DataFrame) -> DataFrame:
    """``buyers`` who are subscribed members. Rows are summed up per address before, so the box office joins with few."""
    members = I.subscribed_members(table(spark, root, "list_members"), list_id).select(
        "member_id", F.lower("email_address").alias("email_address")
    )
    return buyers.join(members, "email_address")


def member_event_history(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """For each subscribed member, the events they bought tickets for and how many orders."""
    lines = _buyer_lines(spark, root, list_id)
    events = lines.groupBy("email_address", "date_label", "event_name").agg(F.count_distinct("order_id").alias("n_orders"))
    return _with_members(spark, root, list_id, events).select("member_id", "date_label", "event_name", "n_orders")


def event_suggestions(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, as_of: str = "2017-12-01"
) -> DataFrame:
    """Upcoming events to suggest to each member, judged by which events the same people go to.

    Two events are alike by the members who hold tickets for both, over the geometric mean of those who hold one for each.
    An event's score for a member adds up its likeness to all events they go to, by orders before ``as_of``.
    """
    buyers = _buyer_lines(spark, root, list_id, as_of).select("email_address", "date_label", "event_name").distinct()
    goes = materialize(_with_members(spark, root, list_id, buyers).select("member_id", "date_label", "event_name").distinct())
    schedule = table(spark, root, "event_schedule").where(F.col("store_id") == O.store_of(list_id))
    upcoming = E.event_labels(schedule).where(F.col("valid") & (F.col("_date") >= F.lit(as_of).cast("date")))
    return E.suggestions(goes, upcoming.select("date_label", "event_name").distinct())


def membership_at_order(spark: SparkSession, root: str) -> DataFrame:
    """The buyer's member record as it stood when each ticket was ordered, and whether they joined only later."""
    orders = _current(spark, root).select(
        "order_id", "store_id", F.col("customer.email_address").alias("email_address"), "processed_at"
    )
    keyed = orders.withColumn("_list", O.list_of(F.col("store_id"))).withColumn("_k", match_key("email_address"))
    histories = M.address_histories(table(spark, root, "list_members"))
    placed = left_join_unique(keyed, histories, ["_list", "_k"], ["list_id", "k"])
    then = F.try_element_at(F.filter("versions", lambda v: v["valid_from"] <= F.col("processed_at")), F.lit(-1))
    placed = placed.withColumn("_then", then)
    return placed.select(
        "order_id", "store_id", "email_address", "processed_at", "_then.record.member_id",
        F.col("_then.record.status").alias("status_then"), F.col("_then.record.company").alias("company_then"),
        "_then.valid_from", F.element_at("versions", -1)["record"]["status"].alias("status_now"),
        (F.col("versions").isNotNull() & F.col("_then").isNull()).alias("joined_later"),
    )


def repeat_attendees(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, min_events: int = 3
) -> DataFrame:
    """Subscribed members who bought tickets for at least ``min_events`` distinct events."""
    buyers = _buyer_lines(spark, root, list_id).groupBy("email_address").agg(
        F.count_distinct(F.struct("date_label", "event_name")).alias("n_events"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    frequent = buyers.where(F.col("n_events") >= min_events)
    return _with_members(spark, root, list_id, frequent).select("member_id", "email_address", "n_events", "n_orders")


def buyers_not_members(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Buyers in a list's store with no member record on that list, for invitations to join."""
    orders = _store_orders(spark, root, list_id).withColumn("email_address", F.lower("customer.email_address"))
    buyers = orders.where(F.col("email_address").isNotNull()).groupBy("email_address").agg(
        F.count(F.lit(1)).alias("n_orders"), F.max("processed_at").alias("last_order")
    )
    members = M.current_members(table(spark, root, "list_members").where(F.col("list_id") == list_id))
    known = members.select(F.lower("email_address").alias("email_address"))
    return buyers.join(known, "email_address", "left_anti")


def _buyer_candidates(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every current order with its buyer's address and each address tier's candidates on the store's mailing list.

    ``keep`` names more columns of the orders.
    """
    buyers = _current(spark, root).select(
        "order_id", "store_id", F.col("customer.email_address").alias("email_address"),
        O.list_of(F.col("store_id")).alias("list_id"), *keep,
    )
    master = I.master_keys(table(spark, root, "list_members"))
    return I.tier_candidates(buyers, master, match_on_name=False, within=("list_id",))


def member_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The parsed lines of all current orders whose buyer is a member, with ``store_id`` and ``member_id``."""
    orders = I.resolve(_buyer_candidates(spark, root, ("lines",))).where(F.col("member_id").isNotNull())
    return O.order_lines(orders, keep=("store_id", "member_id"))


def order_member_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resolve the buyer of every current order to a member by primary, then secondary address, in all stores.

    Each store's buyers are looked up on the store's own mailing list. Also writes
    ``<out>/duplicate_keys`` (per mailing list) and ``<out>/fanout`` (per tier), by default
    in a new folder in the shared checkpoint folder.
    """
    out = out or work_path(spark, "order_member_ids")
    candidates = audited(spark, root, _buyer_candidates(spark, root), out, tiers=("email", "email2"))
    return I.resolve(candidates).select(
        "order_id", "store_id", "email_address", "member_id", "match_tier", "n_candidates"
    )


def survey_coverage_by_event(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Per event, distinct buyers and how many of them ever answered the interest survey."""
    orders = _store_orders(spark, root, list_id).withColumn("buyer", F.lower("customer.email_address"))
    lines = O.order_lines(orders, keep=("buyer",)).where(F.col("date_label").isNotNull())
    event_buyers = lines.where(F.col("buyer").isNotNull()).select("date_label", "event_name", "buyer").distinct()
    answered = (
        table(spark, root, "survey_responses")
        .select(match_key("email_address").alias("buyer"))
        .where(F.col("buyer").isNotNull())
        .distinct()
        .withColumn("_s", F.lit(1))
    )
    flagged = event_buyers.join(answered, "buyer", "left")
    agg = flagged.groupBy("date_label", "event_name").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.count("_s").alias("n_surveyed")
    )
    return agg.select(
        "date_label", "event_name", "n_buyers", "n_surveyed",
        F.when(F.col("n_buyers") > 0, F.col("n_surveyed") / F.col("n_buyers")).alias("coverage"),
    )
