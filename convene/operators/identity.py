"""Identity resolution: guest rows to member ids by primary address, secondary address, then name.

Matching is exact on lowercased, untrimmed keys; null and '' keys never match.
Each tier's master side is reduced to one row per key (smallest member id and
candidate count) before the join, so a guest row is never multiplied by
duplicate master keys and every guest row comes out exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convene.functions import match_key
from convene.operators.common import left_join_unique
from convene.operators.graph import connected_components
from convene.operators.members import current_members

TIERS = ("email", "email2", "name")


def subscribed_members(members: DataFrame, list_id: str | None = None) -> DataFrame:
    """Current records of subscribed members of a list, or of every list without ``list_id``."""
    if list_id is not None:
        members = members.where(F.col("list_id") == list_id)
    return current_members(members).where(F.col("status") == "subscribed")


def master_keys(members: DataFrame, list_id: str | None = None) -> DataFrame:
    """Subscribed current members of a list (of every list without ``list_id``) with their match keys."""
    mf = F.col("merge_fields")
    return subscribed_members(members, list_id).select(
        "list_id",
        "member_id",
        F.lower("email_address").alias("email_address"),
        mf["FNAME"].alias("first_name"),
        mf["LNAME"].alias("last_name"),
        mf["COMPANY"].alias("company"),
        match_key("email_address").alias("k_email"),
        match_key(mf["EMAIL2"]).alias("k_email2"),
        match_key(mf["FNAME"]).alias("k_first"),
        match_key(mf["LNAME"]).alias("k_last"),
    )


def address_candidates(master: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per address: smallest id and count of members holding it as primary, and as secondary.

    ``within`` names columns, such as the list, that separate members from each other.
    """
    prim = master.select(*within, F.col("k_email").alias("k"), "member_id", F.lit(True).alias("_p"))
    sec = master.select(*within, F.col("k_email2").alias("k"), "member_id", F.lit(False).alias("_p"))
    both = prim.unionByName(sec).where(F.col("k").isNotNull())
    return both.groupBy(*within, "k").agg(
        F.min(F.when(F.col("_p"), F.col("member_id"))).alias("id_email"),
        F.count(F.when(F.col("_p"), F.lit(1))).alias("n_email"),
        F.min(F.when(~F.col("_p"), F.col("member_id"))).alias("id_email2"),
        F.count(F.when(~F.col("_p"), F.lit(1))).alias("n_email2"),
    )


def name_candidates(master: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per (first, last) name key: smallest id and number of members."""
    named = master.where(F.col("k_first").isNotNull() & F.col("k_last").isNotNull())
    return named.groupBy(*within, "k_first", "k_last").agg(
        F.min("member_id").alias("id_name"), F.count(F.lit(1)).alias("n_name")
    )


def tier_candidates(
    guests: DataFrame, master: DataFrame, match_on_name: bool | None = None, match_on_address: bool = True,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Guest rows with every tier's smallest candidate id and candidate count.

    Adds ``id_email, n_email, id_email2, n_email2`` and, when the guest table has
    both name columns (or ``match_on_name`` says so), ``id_name, n_name``.
    Both address tiers share one join, as they use the same guest key. A tier
    that is switched off gets null ids and zero counts and costs no join. With
    ``within``, only members that agree with the guest row on those columns are candidates.
    """
    if match_on_name is None:
        match_on_name = {"first_name", "last_name"} <= set(guests.columns)
    g = guests.withColumn("_k", match_key("email_address"))
    if match_on_address:
        out = left_join_unique(g, address_candidates(master, within), [*within, "_k"], [*within, "k"])
    else:
        none_s, none_n = F.lit(None).cast("string"), F.lit(None).cast("long")
        out = g.select("*", none_s.alias("id_email"), none_n.alias("n_email"), none_s.alias("id_email2"), none_n.alias("n_email2"))
    if match_on_name:
        out = out.withColumn("_kf", match_key("first_name")).withColumn("_kl", match_key("last_name"))
        out = left_join_unique(
            out, name_candidates(master, within), [*within, "_kf", "_kl"], [*within, "k_first", "k_last"]
        )
        out = out.drop("_kf", "_kl")
    else:
        out = out.withColumn("id_name", F.lit(None).cast("string")).withColumn("n_name", F.lit(None).cast("long"))
    zero = F.lit(0).cast("long")
    return out.drop("_k").select(
        *guests.columns,
        "id_email", F.coalesce("n_email", zero).alias("n_email"),
        "id_email2", F.coalesce("n_email2", zero).alias("n_email2"),
        "id_name", F.coalesce("n_name", zero).alias("n_name"),
    )


def resolve(candidates: DataFrame) -> DataFrame:
    """The first tier with a candidate wins: its smallest id, tier name and candidate count."""
    tier = (
        F.when(F.col("n_email") > 0, F.lit("email"))
        .when(F.col("n_email2") > 0, F.lit("email2"))
        .when(F.col("n_name") > 0, F.lit("name"))
    )
    member = F.coalesce("id_email", "id_email2", "id_name")
    n = (
        F.when(F.col("n_email") > 0, F.col("n_email"))
        .when(F.col("n_email2") > 0, F.col("n_email2"))
        .when(F.col("n_name") > 0, F.col("n_name"))
        .otherwise(F.lit(0).cast("long"))
    )
    return candidates.select(
        "*", member.alias("member_id"), tier.alias("match_tier"), n.alias("n_candidates")
    )


def resolve_guests(guests: DataFrame, master: DataFrame) -> DataFrame:
    """Every guest row, untouched, followed by ``member_id``, ``match_tier`` and ``n_candidates``."""
    r = resolve(tier_candidates(guests, master))
    return r.select(*guests.columns, "member_id", "match_tier", "n_candidates")


def directory(members: DataFrame, orders: DataFrame, answers: DataFrame, guests: DataFrame) -> DataFrame:
    """One row per set of linked addresses, with the records that hold one of them.

    Only the two addresses of a member record link. Everything else is counted per address before sets are put together.
    """
    first, second = match_key("email_address"), match_key(F.col("merge_fields")["EMAIL2"])
    pairs = members.select(first.alias("a"), second.alias("b"), "member_id", (F.col("status") == "subscribed").alias("subscribed"))
    held = pairs.select(F.explode(F.array_compact(F.array("a", "b"))).alias("k"), "member_id", "subscribed")
    known = held.groupBy("k").agg(F.collect_set("member_id").alias("member_ids"), F.max("subscribed").alias("subscribed"))

    def counted(rows: DataFrame, key: Column, **counts: Column) -> DataFrame:
        rows = rows.withColumn("k", key).where(F.col("k").isNotNull())
        return rows.groupBy("k").agg(*[count.alias(name) for name, count in counts.items()])

    present = F.max(F.col("checked_in").cast("int")).alias("checked_in")
    sources = [
        known,
        counted(orders, match_key("customer.email_address"), n_orders=F.count(F.lit(1))),
        counted(answers.dropDuplicates(["row_id"]), match_key("email_address"), n_responses=F.count(F.lit(1))),
        counted(
            guests.groupBy("guest_row_id", "email_address").agg(present), match_key("email_address"),
            n_guest_rows=F.count(F.lit(1)), n_check_ins=F.sum("checked_in"),
        ),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    every = every.join(connected_components(pairs.select("a", "b")), F.col("k") == F.col("node"), "left")
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_orders", "n_responses", "n_guest_rows", "n_check_ins")]
    people = every.groupBy(F.coalesce("component", "k").alias("person_id")).agg(
        F.sort_array(F.collect_set("k")).alias("addresses"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("member_ids")))).alias("member_ids"),
        F.coalesce(F.max("subscribed"), F.lit(False)).alias("subscribed"), *total,
    )
    return people


def duplicate_key_values(members: DataFrame, list_id: str | None = None) -> DataFrame:
    """Key values held by more than one subscribed member of a list.

    Without ``list_id``, every list is checked by itself and ``list_id`` is the first column.
    """
    sub = subscribed_members(members, list_id)
    within = ["list_id"] if list_id is None else []
    mf = F.col("merge_fields")
    e = F.lower("email_address")
    e2 = F.lower(mf["EMAIL2"])
    first, last = F.lower(mf["FNAME"]), F.lower(mf["LNAME"])
    pair = F.when(e.isNotNull() & e2.isNotNull(), F.concat(e, F.lit(" "), e2))
    name = F.when(first.isNotNull() & last.isNotNull(), F.concat(first, F.lit(" "), last))
    keys = F.array(
        F.struct(F.lit("email").alias("key_name"), e.alias("key_value")),
        F.struct(F.lit("email2").alias("key_name"), F.nullif(e2, F.lit("")).alias("key_value")),
        F.struct(F.lit("email_pair").alias("key_name"), pair.alias("key_value")),
        F.struct(F.lit("name").alias("key_name"), name.alias("key_value")),
    )
    exploded = sub.select(*within, F.inline(keys)).where(F.col("key_value").isNotNull())
    return exploded.groupBy(*within, "key_name", "key_value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def fanout_audit(candidates: DataFrame, tiers: tuple[str, ...] = TIERS) -> DataFrame:
    """Per tier that ran: guest rows against rows of the unreduced left join (k matches count k, none counts 1)."""
    one = F.lit(1).cast("long")
    agg = candidates.agg(
        F.count(F.lit(1)).alias("n_input"), *[F.sum(F.greatest(f"n_{tier}", one)).alias(tier) for tier in tiers]
    )
    long = agg.unpivot("n_input", list(tiers), "tier", "n_joined")
    n_joined = F.coalesce(F.col("n_joined"), F.lit(0)).cast("long")
    return long.select("tier", "n_input", n_joined.alias("n_joined"), (n_joined > F.col("n_input")).alias("exploded"))


def match_rates(resolved: DataFrame) -> DataFrame:
    """Per guest list: rows, rows resolved by each tier, unmatched rows and ambiguous matches."""
    t = F.col("match_tier")
    return resolved.groupBy("guest_list").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(t == "email", 1)).alias("n_email"),
        F.count(F.when(t == "email2", 1)).alias("n_email2"),
        F.count(F.when(t == "name", 1)).alias("n_name"),
        F.count(F.when(t.isNull(), 1)).alias("n_unmatched"),
        F.count(F.when(t.isNotNull() & (F.col("n_candidates") > 1), 1)).alias("n_ambiguous"),
    )


# Single-character edits up to which two names count as similar.
NAME_EDITS = 2


def full_name(first: str, last: str) -> Column:
    """Lowercased 'first last'; null when either part is null or ''."""
    return F.concat(match_key(first), F.lit(" "), match_key(last))


def similar_names(guests: DataFrame, master: DataFrame, max_distance: int = NAME_EDITS) -> DataFrame:
    """For each guest, the member whose full name takes the fewest single-character edits, up to ``max_distance``.

    ``guests`` has ``guest_row_id, first_name, last_name``. A name within d edits of
    another holds at least one of the other's d + 1 even parts unchanged, moved by
    at most d characters. So distinct names are joined on such parts, and only pairs sharing
    one are compared; no pair within the distance is missed and no guest meets every member.
    Returns the guest's columns with ``member_id`` (smallest at the smallest distance),
    ``distance`` and ``n_candidates`` (members at that distance).
    """
    parts, edits = max_distance + 1, range(-max_distance, max_distance + 1)

    def with_keys(names: DataFrame, name: str, lengths, shifts) -> DataFrame:
        """``names`` once per part that a name of each length would have, looked for at each shift."""
        spots = F.array(*[
            F.struct(F.lit(d).alias("longer"), F.lit(i).alias("part"), F.lit(s).alias("shift"))
            for d in lengths for i in range(parts) for s in shifts
        ])
        length = F.length(name) + F.col("spot.longer")
        begin, end = (F.floor(length * (F.col("spot.part") + i) / parts).cast("int") for i in range(2))
        at = begin + F.col("spot.shift")
        text = F.col(name).substr(at + 1, end - begin)
        key = F.struct(length.alias("length"), F.col("spot.part").alias("part"), text.alias("text"))
        return names.withColumn("spot", F.explode(spots)).where(at >= 0).withColumn("key", key).drop("spot")

    known = (
        master.select(F.concat("k_first", F.lit(" "), "k_last").alias("member_name"), "member_id")
        .where(F.col("member_name").isNotNull())
        .groupBy("member_name")
        .agg(F.min("member_id").alias("member_id"), F.count(F.lit(1)).alias("n"))
    )
    known = with_keys(known, "member_name", [0], [0])
    named = guests.withColumn("guest_name", full_name("first_name", "last_name")).where(F.col("guest_name").isNotNull())
    asked = with_keys(named.select("guest_name").distinct(), "guest_name", edits, edits)

    distance = F.levenshtein("guest_name", "member_name", max_distance)
    pairs = (
        asked.join(known, "key")
        .select("guest_name", "member_name", "member_id", "n", distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )
    at_distance = pairs.groupBy("guest_name", "distance").agg(
        F.min("member_id").alias("member_id"), F.sum("n").alias("n_candidates")
    )
    best = at_distance.groupBy("guest_name").agg(
        F.min_by(F.struct("member_id", "distance", "n_candidates"), "distance").alias("best")
    )
    return named.join(best, "guest_name").select(*guests.columns, "best.*")
