"""Jobs over uploaded guest lists: loading, matching to members and match audits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.functions import match_key
from convene.operators import identity as I
from convene.operators import match_model as MM
from convene.operators import orders as O
from convene.operators import survey as S
from convene.operators.common import left_join_unique, materialize
from convene.operators.members import current_members
from convene.operators.orders import list_of
from convene.plans._shared import DEFAULT_LIST, audited, table, written
from convene.session import work_path
from convene.sources.tables import write_table

GUEST_COLUMNS = ["guest_row_id", "guest_list", "email_address", "first_name", "last_name", "company", "checked_in"]


def _event_of_list() -> Column:
    digits = F.regexp_extract("guest_list", r"^guests-([0-9]+)\z", 1)
    return F.when(F.col("guest_list").rlike(r"^guests-[0-9]+\z"), digits.try_cast("bigint"))


def load_guest_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Guest table: one row per guest row id, with the event each list belongs to.

    ``event_id`` is the number in a list named exactly 'guests-<digits>', else null.
    """
    guests = table(spark, root, "guest_rows").dropDuplicates(["guest_row_id"])
    out_df = guests.select(
        "guest_row_id", "guest_list", _event_of_list().alias("event_id"),
        "email_address", "first_name", "last_name", "company", "checked_in",
    )
    return written(spark, out_df, "guests", out)


def _candidates(spark: SparkSession, root: str, list_id: str, names: bool = True, addresses: bool = True) -> DataFrame:
    master = I.master_keys(table(spark, root, "list_members"), list_id)
    guests = table(spark, root, "guest_rows").select(*GUEST_COLUMNS)
    return I.tier_candidates(guests, master, match_on_name=names, match_on_address=addresses)


def guest_match_primary_email(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Each guest row's smallest subscribed member with the same primary address, and the candidate count."""
    c = _candidates(spark, root, list_id, names=False)
    return c.select("guest_row_id", F.col("id_email").alias("member_id"), F.col("n_email").alias("n_candidates"))


def guest_match_secondary_email(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Each guest row's smallest subscribed member whose secondary address is the guest's address."""
    c = _candidates(spark, root, list_id, names=False)
    return c.select("guest_row_id", F.col("id_email2").alias("member_id"), F.col("n_email2").alias("n_candidates"))


def guest_match_name(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Each guest row's smallest subscribed member with the same first and last name, ignoring case."""
    c = _candidates(spark, root, list_id, addresses=False)
    return c.select("guest_row_id", F.col("id_name").alias("member_id"), F.col("n_name").alias("n_candidates"))


def resolve_guest_list(guests: DataFrame, members: DataFrame, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Entry point: resolve any guest table against a member table's subscribed members of ``list_id``."""
    return I.resolve_guests(guests, I.master_keys(members, list_id))


def guest_list_member_ids(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, out: str | None = None
) -> DataFrame:
    """Resolve every guest row to a member id by primary address, secondary address, then name.

    Also writes the audits of the run: duplicate master keys to ``<out>/duplicate_keys``
    and per-tier join fan-out to ``<out>/fanout``. Without ``out``, they go to a new folder
    ``guest_list_member_ids-...`` in the shared checkpoint folder. Returns the resolved rows.
    """
    out = out or work_path(spark, "guest_list_member_ids")
    candidates = audited(spark, root, _candidates(spark, root, list_id), out, list_id)
    return I.resolve(candidates).select(*GUEST_COLUMNS, "member_id", "match_tier", "n_candidates")


def _resolved(spark: SparkSession, root: str, list_id: str) -> DataFrame:
    candidates = _candidates(spark, root, list_id)
    return I.resolve(candidates).select(*GUEST_COLUMNS, "member_id", "match_tier", "n_candidates")


def _guest_candidates_by_list(spark: SparkSession, root: str) -> DataFrame:
    """Every guest row with its event, that event's mailing list, and each tier's candidates on that list."""
    stores = table(spark, root, "event_schedule").where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min("store_id").alias("store_id")
    )
    lists = stores.select(F.col("event_id").alias("_event"), list_of(F.col("store_id")).alias("list_id"))
    guests = table(spark, root, "guest_rows").select(*GUEST_COLUMNS, _event_of_list().alias("event_id"))
    placed = left_join_unique(guests, lists, ["event_id"], ["_event"])
    return I.tier_candidates(placed, I.master_keys(table(spark, root, "list_members")), within=("list_id",))


def guests_by_list(spark: SparkSession, root: str, candidates: DataFrame | None = None) -> DataFrame:
    """Every guest row with its event, mailing list and member; ``candidates`` are those of a run that wrote them."""
    resolved = I.resolve(_guest_candidates_by_list(spark, root) if candidates is None else candidates)
    return resolved.select(*GUEST_COLUMNS, "event_id", "list_id", "member_id", "match_tier", "n_candidates")


def guest_list_member_ids_by_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resolve all uploaded guest lists at once, each against the mailing list of its own event.

    A list's event names a ticket store, and the store its mailing list. Rows of unknown
    events stay, unresolved. Also writes ``<out>/duplicate_keys`` (per mailing list) and
    ``<out>/fanout`` (per tier), by default in a new folder in the shared checkpoint folder.
    """
    out = out or work_path(spark, "guest_list_member_ids_by_list")
    return guests_by_list(spark, root, audited(spark, root, _guest_candidates_by_list(spark, root), out))


def guest_name_suggestions(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, max_distance: int = I.NAME_EDITS
) -> DataFrame:
    """For guests whom no exact key resolves, the member with the most similar name, for a person to confirm."""
    guests = unmatched_guests(spark, root, list_id).select("guest_row_id", "first_name", "last_name")
    master = I.master_keys(table(spark, root, "list_members"), list_id)
    return I.similar_names(guests, master, max_distance).select(
        "guest_row_id", "first_name", "last_name", "member_id", "distance", "n_candidates"
    )


def guest_match_probabilities(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, least: float = 0.5, out: str | None = None
) -> DataFrame:
    """How likely each guest is a given member, so that people check only doubtful matches.

    What an equal address, name or company is worth is learnt from how often they are equal. Writes the share of matches
    and each comparison's chances to ``<out>/model`` and returns the pairs that match with probability ``least`` or more.
    """
    out = out or work_path(spark, "guest_match_probabilities")
    guests = table(spark, root, "guest_rows").dropDuplicates(["guest_row_id"])
    names = [match_key("first_name").alias("first"), match_key("last_name").alias("last"), match_key("company").alias("company")]
    left = guests.select("guest_row_id", F.array_compact(F.array(match_key("email_address"))).alias("addresses"), *names)
    held = F.when(F.col("k_email").isNotNull(), F.array_distinct(F.array_compact(F.array("k_email", "k_email2"))))
    right = I.master_keys(table(spark, root, "list_members"), list_id).select(
        "member_id", F.coalesce(held, F.array().cast("array<string>")).alias("addresses"), *names
    )
    left, right = materialize(left), materialize(right)
    counts = MM.pattern_counts(left, right)
    if not counts:
        return MM.likely_matches(left, right, MM.MatchModel(0.0, *[np.zeros(len(MM.COMPARISONS))] * 2), [], least)
    model = MM.fit_matches(counts)
    chances = zip(MM.COMPARISONS, model.matches.tolist(), model.others.tolist(), strict=True)
    rows = [("share_of_pairs", model.share, 1 - model.share), *chances]
    write_table(spark.createDataFrame(rows, "measure string, matches double, others double"), f"{out}/model")
    return MM.likely_matches(left, right, model, list(counts), least)


def person_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One directory of everybody known by an address: members of all lists, ticket buyers, survey answers and guests.

    The two addresses of a member record belong to one person, and so do addresses linked through others. Writes the directory.
    """
    people = I.directory(
        current_members(table(spark, root, "list_members")), O.current_orders(table(spark, root, "ticket_orders")),
        table(spark, root, "survey_responses"), table(spark, root, "guest_rows"),
    )
    return written(spark, people, "person_directory", out)


def master_duplicate_keys(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Key values more than one subscribed member holds, which make matching ambiguous."""
    return I.duplicate_key_values(table(spark, root, "list_members"), list_id)


def guest_join_fanout_audit(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Row counts of the unreduced guest-to-member joins per tier."""
    return I.fanout_audit(_candidates(spark, root, list_id))


def unmatched_guests(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Guest rows no tier resolves, one per guest row id, for manual follow-up."""
    resolved = _resolved(spark, root, list_id)
    return (
        resolved.where(F.col("member_id").isNull())
        .dropDuplicates(["guest_row_id"])
        .select("guest_row_id", "guest_list", "email_address", "first_name", "last_name")
    )


def guest_list_match_rates(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Per guest list, rows resolved by each tier, unmatched rows and ambiguous matches."""
    return I.match_rates(_resolved(spark, root, list_id))


def event_attendee_profiles(
    spark: SparkSession, root: str, list_id: str = DEFAULT_LIST, event_id: int = 5040, out: str | None = None
) -> DataFrame:
    """An event's attendee table for grouping: checked-in guests resolved to members with survey topics.

    Writes the attendee table and returns it.
    """
    members = table(spark, root, "list_members")
    master = I.master_keys(members, list_id)
    guests = table(spark, root, "guest_rows").select(*GUEST_COLUMNS).where(
        (F.col("guest_list") == f"guests-{event_id}") & F.col("checked_in")
    )
    resolved = I.resolve_guests(guests, master).where(F.col("member_id").isNotNull())
    ids = resolved.select("member_id").distinct()
    people = master.join(ids, "member_id", "left_semi").select(
        "member_id", "first_name", "last_name", "company", F.col("email_address").alias("_key")
    )
    result = S.with_interests(people, table(spark, root, "survey_responses")).drop("_key")
    return written(spark, result, f"attendees-{event_id}", out)
