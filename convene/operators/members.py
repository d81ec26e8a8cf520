"""Mailing-list members: current records, flattened rosters, field audits and bulk field updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.functions import match_key
from convene.operators.common import latest_per_key

# Member statuses the mailing list knows.
VALID_STATUSES = ("subscribed", "unsubscribed", "cleaned", "pending", "archived", "transactional")

# Custom field tags and the roster column each one fills.
ROSTER_FIELDS = {
    "FNAME": "first_name",
    "LNAME": "last_name",
    "EMAIL2": "email_address_2",
    "COMPANY": "company",
    "TITLE": "title",
    "TOPICSSURV": "topics_survey",
}

# The field that records whether a member completed the interest survey, and its allowed values.
SURVEY_TAG = "TOPICSSURV"
SURVEY_VALUES = ("yes", "no")

MEMBER_KEY = ["list_id", "member_id"]
MEMBER_COLUMNS = ["list_id", "member_id", "email_address", "status", "merge_fields", "last_changed"]


def current_members(members: DataFrame, valid_only: bool = False) -> DataFrame:
    """Each member's current record per list: the row with the latest ``last_changed``.

    Exact repeats count once. With ``valid_only``, rows with an unknown status
    take no part before the newest row is chosen.
    """
    if valid_only:
        members = members.where(F.col("status").isin(*VALID_STATUSES))
    return latest_per_key(members, MEMBER_KEY, [F.col("last_changed").desc()]).select(*MEMBER_COLUMNS)


def address_histories(members: DataFrame) -> DataFrame:
    """All versions of the records that hold an address as primary: ``list_id, k, versions``, oldest first.

    Of records changed at the same time, the one with the smallest member id counts.
    """
    record = F.struct("member_id", "status", F.col("merge_fields")["COMPANY"].alias("company")).alias("record")
    rows = members.select("list_id", match_key("email_address").alias("k"), F.col("last_changed").alias("valid_from"), record)
    single = rows.where(F.col("k").isNotNull()).groupBy("list_id", "k", "valid_from").agg(F.min("record").alias("record"))
    versions = F.sort_array(F.collect_list(F.struct("valid_from", "record")))
    return single.groupBy("list_id", "k").agg(versions.alias("versions"))


def invalid_status_rows(members: DataFrame) -> DataFrame:
    """Rows whose status is not one the mailing list knows (null included), for quarantine."""
    return members.where(~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False)))


def field_lookup(catalog: DataFrame) -> DataFrame:
    """One row per (list_id, tag): the definition with the highest ``merge_id`` wins.

    ``clash`` marks a display name that another tag of the same list also uses,
    so both cannot become columns of one flattened table.
    """
    latest = latest_per_key(catalog, ["list_id", "tag"], [F.col("merge_id").desc()])
    n_same = F.count(F.lit(1)).over(Window.partitionBy("list_id", "name"))
    return latest.select("list_id", "tag", "name", "field_type", (n_same > 1).alias("clash"))


def catalog_tags(catalog: DataFrame) -> DataFrame:
    """Per list, the set of catalogued tags. Small: one row per list, one entry per field."""
    return catalog.groupBy("list_id").agg(F.collect_set("tag").alias("_tags"))


def flatten_fields(members: DataFrame, catalog: DataFrame, fields: dict[str, str] = ROSTER_FIELDS) -> DataFrame:
    """Add one column per field tag, taken from ``merge_fields``; null when absent or not catalogued.

    The catalog is reduced to one short tag set per list, which Spark broadcasts; the
    field catalog is a small dimension that does not grow with the members.
    """
    tagged = members.join(catalog_tags(catalog), "list_id", "left")
    cols = [
        F.when(F.coalesce(F.array_contains("_tags", tag), F.lit(False)), F.col("merge_fields")[tag]).alias(name)
        for tag, name in fields.items()
    ]
    return tagged.select(*members.columns, *cols)


def active_roster(members: DataFrame, catalog: DataFrame, list_id: str) -> DataFrame:
    """The master list: a list's subscribed current members, fields flattened, primary address lowercased."""
    current = current_members(members.where(F.col("list_id") == list_id))
    subscribed = current.where(F.col("status") == "subscribed")
    flat = flatten_fields(subscribed, catalog.where(F.col("list_id") == list_id))
    return flat.select(
        "member_id", F.lower("email_address").alias("email_address"), "status", *ROSTER_FIELDS.values()
    )


def without_survey(roster: DataFrame) -> DataFrame:
    """Members whose survey flag is not exactly 'yes'; null, '', 'no' and 'Yes' all stay."""
    return roster.where(~F.col("topics_survey").eqNullSafe("yes"))


def field_values(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalogued custom field of every current member as (tag, display name, value)."""
    lookup = field_lookup(catalog).select("list_id", "tag", F.col("name").alias("field_name"))
    entries = current.select("list_id", "member_id", F.explode("merge_fields").alias("tag", "value"))
    return entries.join(lookup, ["list_id", "tag"], "inner").select(
        "list_id", "member_id", "tag", "field_name", "value"
    )


def fields_of(current: DataFrame, requested: DataFrame) -> DataFrame:
    """Raw custom fields of the requested (list_id, member_id) pairs that have a current record."""
    pairs = requested.select(*MEMBER_KEY).distinct()
    return current.join(pairs, MEMBER_KEY, "left_semi").select(*MEMBER_KEY, "merge_fields")


def status_counts(current: DataFrame) -> DataFrame:
    """Number of current members per list and status."""
    return current.groupBy("list_id", "status").agg(F.count(F.lit(1)).alias("n_members"))


def fill_rates(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued (list, tag): members, members with the tag, and members with a non-blank value."""
    tags = catalog.select("list_id", "tag").distinct()
    n_members = current.groupBy("list_id").agg(F.count(F.lit(1)).alias("n_members"))
    entries = current.select("list_id", F.explode("merge_fields").alias("tag", "value"))
    filled = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    per_tag = (
        entries.join(tags, ["list_id", "tag"], "left_semi")
        .groupBy("list_id", "tag")
        .agg(
            F.count(F.lit(1)).alias("n_present"),
            F.count(F.when(F.length(filled) > 0, F.lit(1))).alias("n_filled"),
        )
    )
    out = tags.join(n_members, "list_id", "left").join(per_tag, ["list_id", "tag"], "left")
    n = F.coalesce("n_members", F.lit(0))
    return out.select(
        "list_id",
        "tag",
        n.alias("n_members"),
        F.coalesce("n_present", F.lit(0)).alias("n_present"),
        F.coalesce("n_filled", F.lit(0)).alias("n_filled"),
        F.when(n > 0, F.coalesce("n_filled", F.lit(0)) / n).alias("fill_rate"),
    )


def email_conflicts(roster: DataFrame) -> DataFrame:
    """Ordered pairs of distinct members where the first's secondary address is the second's primary."""
    a = roster.select("member_id", match_key("email_address_2").alias("address")).where(F.col("address").isNotNull())
    b = roster.select(F.col("member_id").alias("other_member_id"), match_key("email_address").alias("address"))
    return a.join(b, "address", "inner").where(F.col("member_id") != F.col("other_member_id")).select(
        "member_id", "other_member_id", "address"
    )


def survey_update_requests(updates: DataFrame) -> DataFrame:
    """One row per distinct update id, only requests addressed to the survey field (tag in any case)."""
    return updates.dropDuplicates(["update_id"]).where(F.upper("tag") == SURVEY_TAG)


def classify_updates(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``reason`` to each survey-field request: null when valid, else the first rule broken.

    'bad_tag' when the tag is not exactly the field's tag, 'bad_value' when the
    value is not exactly an allowed one, 'unknown_member' when the member has no
    current record.
    """
    known = current.select(*MEMBER_KEY).withColumn("_known", F.lit(True))
    r = requests.join(known, MEMBER_KEY, "left")
    reason = (
        F.when(F.col("tag") != SURVEY_TAG, F.lit("bad_tag"))
        .when(~F.coalesce(F.col("value").isin(*SURVEY_VALUES), F.lit(False)), F.lit("bad_value"))
        .when(F.col("_known").isNull(), F.lit("unknown_member"))
    )
    return r.withColumn("reason", reason).drop("_known")


def winning_updates(valid: DataFrame) -> DataFrame:
    """Per member, the valid request with the latest ``requested_at``, ties to the highest update id."""
    return latest_per_key(valid, MEMBER_KEY, [F.col("requested_at").desc(), F.col("update_id").desc()])


def set_field(merge_fields, tag: str, value):
    """``merge_fields`` with ``tag`` set to ``value``: replaced in place when present, appended when absent."""
    return F.when(
        F.array_contains(F.map_keys(merge_fields), F.lit(tag)),
        F.transform_values(merge_fields, lambda k, v: F.when(k == F.lit(tag), value).otherwise(v)),
    ).otherwise(F.map_concat(merge_fields, F.create_map(F.lit(tag), value)))


def apply_field_updates(current: DataFrame, winners: DataFrame, tag: str = SURVEY_TAG) -> DataFrame:
    """Current members with each winner's value under ``tag``; all other entries and columns unchanged."""
    w = winners.select(*MEMBER_KEY, F.col("value").alias("_new"))
    joined = current.join(w, MEMBER_KEY, "left")
    merged = F.when(F.col("_new").isNull(), F.col("merge_fields")).otherwise(
        set_field(F.col("merge_fields"), tag, F.col("_new"))
    )
    return joined.select(
        "list_id", "member_id", "email_address", "status", merged.alias("merge_fields"), "last_changed"
    )


def conform_names(df: DataFrame) -> DataFrame:
    """Rename the raw id and address columns to the display names used by sheets: Member ID, Email Address."""
    renames = {c: n for c, n in (("member_id", "Member ID"), ("email_address", "Email Address")) if c in df.columns}
    return df.withColumnsRenamed(renames)


def flatten_by_display_name(members: DataFrame, catalog: DataFrame, list_id: str) -> DataFrame:
    """One column per catalogued field of ``list_id``, named by its display name (the later definition wins).

    Display names come from the list's field catalog, a small dimension that is
    read to build the column list. Two tags sharing a display name (compared
    case-insensitively, as Spark resolves columns) are rejected rather than
    letting one overwrite the other. Absent fields are null.
    """
    lookup = field_lookup(catalog.where(F.col("list_id") == list_id)).collect()
    names = sorted(((r.tag, r.name) for r in lookup), key=lambda x: x[0])
    seen: dict[str, str] = {}
    for tag, name in names:
        key = name.lower()
        if key in seen:
            raise ValueError(f"fields {seen[key]!r} and {tag!r} share the display name {name!r}")
        seen[key] = tag
    cols = [F.col("merge_fields")[tag].alias(name) for tag, name in names]
    return members.select(*[c for c in members.columns if c != "merge_fields"], *cols)
