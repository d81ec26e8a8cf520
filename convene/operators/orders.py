"""Ticket-store orders: current versions, parsed lines, event matching and sales summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convene.functions import match_key, title_parts
from convene.operators.common import latest_per_key

ORDER_COLUMNS = [
    "order_id", "store_id", "customer", "lines", "currency", "order_total", "processed_at", "updated_at",
]


def store_of(list_id: str) -> str:
    """The ticket store that belongs to a mailing list."""
    return f"tix-{list_id}"


def list_of(store_id: Column) -> Column:
    """The mailing list a ticket store belongs to; null for a store not named after one."""
    return F.when(store_id.startswith(store_of("")), store_id.substr(F.lit(len(store_of("")) + 1), F.length(store_id)))


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order's latest delivered version (latest ``updated_at``); exact repeats count once."""
    return latest_per_key(orders, ["order_id"], [F.col("updated_at").desc()]).select(*ORDER_COLUMNS)


def order_lines(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of each order, 1-based ``line_no``, with the title split into its parts.

    Null or empty ``lines`` give no rows. ``keep`` names extra order columns to carry along.
    """
    exploded = current.select("order_id", *keep, F.posexplode("lines").alias("_pos", "_line"))
    parts = title_parts(F.col("_line.product_title"))
    return exploded.select(
        "order_id",
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line.line_id").alias("line_id"),
        F.col("_line.product_title").alias("product_title"),
        F.col("_line.quantity").alias("quantity"),
        F.col("_line.price").alias("price"),
        parts["date_label"].alias("date_label"),
        parts["event_name"].alias("event_name"),
        parts["ticket_name"].alias("ticket_name"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines whose title is null or does not fit ``LABEL - NAME - TICKET``."""
    return lines.where(F.col("date_label").isNull()).select("order_id", "line_no", "product_title")


def titles_joined(lines_col: str = "lines"):
    """All non-null product titles of an order joined by ', ' in line order ('' for no lines)."""
    return F.array_join(F.transform(F.col(lines_col), lambda l: l["product_title"]), ", ")


def order_titles(current: DataFrame) -> DataFrame:
    """Per order, the buyer's address as stored and all its titles in line order."""
    return current.select(
        "order_id",
        F.col("customer.email_address").alias("email_address"),
        titles_joined().alias("order_line_product_titles"),
    )


def orders_for_event(current: DataFrame, date_label, event_name: str) -> DataFrame:
    """Orders with at least one line whose parsed label and name equal the event's, case-sensitively.

    ``date_label`` is a label string or a constant column expression.
    """
    label = date_label if isinstance(date_label, Column) else F.lit(date_label)

    def matches(line):
        p = title_parts(line["product_title"])
        return (p["date_label"] == label) & (p["event_name"] == F.lit(event_name))

    return current.where(F.coalesce(F.exists("lines", matches), F.lit(False)))


def owing_by_event(members: DataFrame, orders: DataFrame, answers: DataFrame) -> DataFrame:
    """Subscribed members who hold tickets and neither are marked as surveyed nor have answered, per list and event.

    Tickets are summed up per store, address and event first, so a box office joins with one row an event.
    Of an order's lines only titles and quantities are read, so orders from downloads and from the export both fit.
    """
    fields = F.col("merge_fields")
    owing = members.where((F.col("status") == "subscribed") & ~fields["TOPICSSURV"].eqNullSafe("yes")).select(
        "list_id", "member_id", match_key("email_address").alias("email_address"), fields["FNAME"].alias("first_name"),
        fields["LNAME"].alias("last_name"), fields["COMPANY"].alias("company"),
    )
    owing = owing.join(answers.select(match_key("email_address").alias("email_address")), "email_address", "left_anti")
    bought = orders.select("*", list_of(F.col("store_id")).alias("list_id"), match_key("customer.email_address").alias("email_address"))
    lines = bought.where(F.col("email_address").isNotNull()).select("list_id", "email_address", F.explode("lines").alias("_line"))
    title = title_parts(F.col("_line.product_title"))
    lines = lines.select(
        "list_id", "email_address", "_line.quantity", title["date_label"].alias("date_label"), title["event_name"].alias("event_name")
    )
    tickets = lines.where(F.col("date_label").isNotNull()).groupBy("list_id", "email_address", "date_label", "event_name").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("tickets")
    )
    return owing.join(tickets, ["list_id", "email_address"]).select(
        "list_id", "member_id", "date_label", "event_name", "email_address", "first_name", "last_name", "company", "tickets"
    )


def ticket_type_counts(lines: DataFrame) -> DataFrame:
    """Lines, orders, tickets and revenue per (date label, event, ticket type) over well-formed lines.

    Aggregated in two steps (per order, then per ticket type) so that counting
    distinct orders needs no separate distinct pass.
    """
    ok = lines.where(F.col("date_label").isNotNull())
    keys = ["date_label", "event_name", "ticket_name"]
    line_rev = F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(), F.col("price") * F.col("quantity"))
    per_order = ok.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_tickets"),
        F.sum(line_rev).alias("_revenue"),
    )
    return per_order.groupBy(*keys).agg(
        F.sum("_lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_tickets").cast("long").alias("tickets"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
    )


def buyer_key(current: DataFrame) -> DataFrame:
    """Add ``buyer``: the lowercased customer address (null stays null; '' is kept as a value)."""
    return current.withColumn("buyer", F.lower("customer.email_address"))


def event_buyer_counts(current: DataFrame) -> DataFrame:
    """Orders and distinct non-null buyers per event, an event being a (date label, name) of a title."""
    events = _event_orders(current)
    per_buyer = events.groupBy("date_label", "event_name", "buyer").agg(F.count(F.lit(1)).alias("_n"))
    return per_buyer.groupBy("date_label", "event_name").agg(
        F.sum("_n").cast("long").alias("n_orders"), F.count("buyer").alias("n_buyers")
    )


def _event_orders(current: DataFrame) -> DataFrame:
    lines = order_lines(buyer_key(current), keep=("buyer",))
    return lines.where(F.col("date_label").isNotNull()).select("date_label", "event_name", "order_id", "buyer").distinct()


def approx_event_buyers(current: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact order counts and sketched distinct-buyer counts per event.

    A HyperLogLog sketch per event (2^lg_k buckets) keeps memory per group fixed
    whatever the number of buyers; below a few thousand distinct values the
    sketch still holds every value and its count is exact.
    """
    events = _event_orders(current)
    return events.groupBy("date_label", "event_name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        # The sketch leaves out empty strings, which are one more buyer.
        (F.hll_sketch_estimate(F.hll_sketch_agg("buyer", lg_k)) + F.max(F.when(F.col("buyer") == "", 1).otherwise(0)))
        .cast("double")
        .alias("est_buyers"),
    )


def buyer_shares(current: DataFrame, min_share: float) -> DataFrame:
    """Buyers whose share of all current orders is at least ``min_share``.

    Order counts per buyer are combined in each map task before the shuffle,
    so a buyer on a large share of orders (a box office) costs one row per task.
    The total is a scalar subquery over the same counts (the null buyer
    included), evaluated once while the query runs; nothing is collected first.
    """
    counts = buyer_key(current).groupBy("buyer").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("buyer").isNotNull() & (F.col("_n") >= total * F.lit(min_share))).select(
        F.col("buyer").alias("email_address"), (F.col("_n") / total).cast("double").alias("est_share")
    )


def tickets_per_order(lines_col: str = "lines"):
    """Sum of line quantities of an order, null quantities as 0; null or empty lines give 0."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(F.col(lines_col), zero, lambda acc, l: acc + F.coalesce(l["quantity"].cast("long"), zero))
    return F.coalesce(total, zero)


def order_size_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tickets per order, per store.

    ``percentile_approx`` keeps a bounded summary per store (rank error about
    n / accuracy) and merges summaries across tasks.
    """
    sized = current.select("store_id", tickets_per_order().alias("tickets"))
    q = F.percentile_approx("tickets", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "store_id",
        "n_orders",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )
