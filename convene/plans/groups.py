"""Jobs over event attendees: features, discussion groups and group reports.

``discussion_groups`` clusters once and writes its groups; reports given that folder as ``groups``
read them. Without it, reports on learned groups cluster first, and the others use
stand-in groups: one plus the sum of five topic flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators import balance as B
from convene.operators import clustering as C
from convene.operators import groups as G
from convene.operators import seating as T
from convene.operators.common import materialize
from convene.operators.identity import master_keys
from convene.operators.survey import TOPIC_OPTIONS, with_interests
from convene.plans._shared import table, written
from convene.plans.identity import guests_by_list
from convene.session import work_path
from convene.sources.tables import write_table

DEFAULT_SPLIT = (1, 3)


def _attendees(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "attendees")


def _groups(spark: SparkSession, root: str, groups: str | None) -> DataFrame:
    """The attendee table that ``discussion_groups`` wrote to ``groups``, or else attendees in stand-in groups."""
    return spark.read.parquet(groups) if groups else G.stand_in_groups(_attendees(spark, root))


def _with_features(att: DataFrame, scaling: float = 0.1, seed: int = G.SPLIT_SEED) -> DataFrame:
    cols = G.topic_columns(att)
    spread = G.company_spread(att, scaling, seed)
    return spread.withColumn("features", G.feature_vector(cols))


def attendee_topic_features(spark: SparkSession, root: str) -> DataFrame:
    """Topic features used for grouping, one row per attendee and topic."""
    att = _attendees(spark, root)
    return G.topic_features_long(att, G.topic_columns(att))


def company_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One-hot company encoding per event, as the index of the attendee's company."""
    return G.company_indicators(_attendees(spark, root))


def event_company_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employers per event, a missing company counting as one."""
    return G.company_count(_attendees(spark, root))


def company_spread_labels(spark: SparkSession, root: str, scaling: float = 0.1) -> DataFrame:
    """Company dissimilarity feature that pushes colleagues towards different groups."""
    return G.company_spread(_attendees(spark, root), scaling).select(
        "attendee_id", "event_id", "company", "company_dissimilarity"
    )


def attendee_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each attendee's feature vector: selected topic flags then the company dissimilarity."""
    return _with_features(_attendees(spark, root)).select("attendee_id", "event_id", "features")


def _grouped(attendees: DataFrame, k: int, scaling: float = 0.1) -> DataFrame:
    """Attendees with ``company_dissimilarity`` and the discussion group of their event they belong to."""
    feats = materialize(_with_features(attendees, scaling))
    groups = C.kmeans_per_event(feats, dim=len(G.topic_columns(attendees)) + 1, k=k)
    return feats.drop("features").join(groups, ["attendee_id", "event_id"])


def _learned_groups(
    spark: SparkSession, root: str, k: int, out: str | None = None, groups: str | None = None
) -> DataFrame:
    """The attendee table with each one's discussion group: the one at ``groups``, or else a new one, which is written."""
    if groups:
        return spark.read.parquet(groups)
    return written(spark, _grouped(_attendees(spark, root), k), "discussion_groups", out)


def discussion_groups(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Cluster each event's attendees into discussion groups; writes the attendee table with its group."""
    learned = _learned_groups(spark, root, k, out)
    return learned.select("attendee_id", "event_id", "company_dissimilarity", "group_no")


def equal_discussion_groups(
    spark: SparkSession, root: str, k: int = 5, scaling: float = 0.1, out: str | None = None
) -> DataFrame:
    """Cluster each event's attendees into discussion groups of equal size; writes the attendee table with its group."""
    feats = materialize(_with_features(_attendees(spark, root), scaling))
    grouped = feats.drop("features").join(B.equal_groups(feats, k), ["attendee_id", "event_id"])
    learned = written(spark, grouped, "equal_groups", out)
    return learned.select("attendee_id", "event_id", "company_dissimilarity", "group_no")


def discussion_group_topics(spark: SparkSession, root: str, k: int = 5, groups: str | None = None) -> DataFrame:
    """Topic popularity and top topics of the learned discussion groups, to name each group and brief its host."""
    learned = _learned_groups(spark, root, k, groups=groups)
    popularity = G.topic_popularity(learned, G.topic_columns(_attendees(spark, root)))
    counts = popularity.select("event_id", "group_no", "topic", F.col("_n").alias("n"), F.col("_s").alias("n_interested"))
    return counts.join(G.top_topics(popularity), ["event_id", "group_no", "topic"])


def group_sizes(spark: SparkSession, root: str, groups: str | None = None) -> DataFrame:
    """Size of each non-empty group per event."""
    return G.group_sizes(_groups(spark, root, groups))


def group_topic_popularity(spark: SparkSession, root: str, groups: str | None = None) -> DataFrame:
    """Percentage of each group interested in each selected topic."""
    att = _attendees(spark, root)
    return G.topic_popularity(_groups(spark, root, groups), G.topic_columns(att)).select(
        "event_id", "group_no", "topic", "pct"
    )


def group_top_topics(spark: SparkSession, root: str, groups: str | None = None) -> DataFrame:
    """Each group's most popular topics and each topic's most interested groups, ties included."""
    att = _attendees(spark, root)
    return G.top_topics(G.topic_popularity(_groups(spark, root, groups), G.topic_columns(att)))


def split_one_group(
    spark: SparkSession, root: str, g: int = 3, seed: int = G.SPLIT_SEED, groups: str | None = None
) -> DataFrame:
    """Split group ``g`` of each event into random halves."""
    grouped = _groups(spark, root, groups).select("attendee_id", "event_id", "group_no")
    return G.split_group(grouped, g, seed)


def split_discussion_groups(
    spark: SparkSession, root: str, labels=DEFAULT_SPLIT, seed: int = G.SPLIT_SEED, groups: str | None = None
) -> DataFrame:
    """Split several groups at once, named by their original labels."""
    grouped = _groups(spark, root, groups).select("attendee_id", "event_id", "group_no")
    return G.split_groups(grouped, labels, seed)


def balanced_group_splitting(
    spark: SparkSession, root: str, max_size: int = 12, groups: str | None = None
) -> DataFrame:
    """Final group sizes after splitting each event's largest group until none exceeds ``max_size``."""
    sizes = G.group_sizes(_groups(spark, root, groups))
    return G.balanced_sizes(sizes, max_size)


def group_map_2d(spark: SparkSession, root: str, groups: str | None = None) -> DataFrame:
    """Two-dimensional map of each event's attendees by the first two principal components."""
    att = _groups(spark, root, groups)
    feats = _with_features(att.drop("company_dissimilarity")).select(
        "attendee_id", "event_id", G.attendee_label().alias("label"), "group_no", "company_dissimilarity", "features"
    )
    return C.pca_2d(feats, dim=len(G.topic_columns(att)) + 1).select("attendee_id", "event_id", "label", "group_no", "company_dissimilarity", "x", "y")


def group_company_mixing(spark: SparkSession, root: str, groups: str | None = None) -> DataFrame:
    """How well each group mixes employers."""
    return G.company_mixing(_groups(spark, root, groups))


def company_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event, how many attendee pairs are colleagues (distance 0) and how many are not (distance 1)."""
    return G.company_distance_summary(_attendees(spark, root))


def group_colleague_counts(spark: SparkSession, root: str, groups: str | None = None) -> DataFrame:
    """Companies with two or more attendees in one group, with the number of colleague pairs to separate."""
    return G.colleague_counts(_groups(spark, root, groups))


def discussion_group_mixing(spark: SparkSession, root: str, k: int = 5, groups: str | None = None) -> DataFrame:
    """How well the learned discussion groups mix employers: size, distinct companies, largest company share.

    Runs the grouping job and reports on its groups, so organisers can see
    whether colleagues still cluster together before splitting groups by hand.
    """
    return G.company_mixing(_learned_groups(spark, root, k, groups=groups))


def discussion_table_plan(
    spark: SparkSession, root: str, k: int = 5, max_size: int = 12, out: str | None = None, groups: str | None = None
) -> DataFrame:
    """Seat attendees: the learned discussion groups, split until each fits a table of ``max_size``.

    Writes the attendee table with its final groups and returns the seating columns.
    """
    seated = G.split_to_size(_learned_groups(spark, root, k, groups=groups), max_size)
    return written(spark, seated, "table_plan", out).select(
        "attendee_id", "event_id", "first_name", "last_name", "company_dissimilarity", "learned_group", "group_no"
    )


def discussion_rounds_seating(
    spark: SparkSession, root: str, k: int = 5, max_size: int = 12, out: str | None = None, groups: str | None = None
) -> DataFrame:
    """Seat attendees for three rounds, the first as in ``discussion_table_plan``, so that few people meet twice.

    Writes the seating plan of all rounds.
    """
    seated = materialize(G.split_to_size(_learned_groups(spark, root, k, groups=groups), max_size))
    return written(spark, T.seating_rounds(seated, max_size), "seating_rounds", out)


def discussion_table_briefings(
    spark: SparkSession, root: str, k: int = 5, max_size: int = 12, out: str | None = None, groups: str | None = None
) -> DataFrame:
    """Everything organisers need from one grouping run, and a briefing for each table's host.

    Groups are learned once, or read from ``groups``, and written in four tables under ``out``: ``attendees`` with
    learned group and table, ``group_sizes``, the two-dimensional ``map`` of attendees, and the ``briefings``, which are returned.
    """
    out = out or work_path(spark, "table_briefings")
    learned = _learned_groups(spark, root, k, f"{out}/groups", groups)
    cols = G.topic_columns(learned)
    seated = written(spark, G.split_to_size(learned, max_size), "attendees", f"{out}/attendees")
    write_table(G.group_sizes(learned), f"{out}/group_sizes")
    places = C.pca_2d(seated.withColumn("features", G.feature_vector(cols)), dim=len(cols) + 1)
    labelled = places.select("attendee_id", "event_id", G.attendee_label().alias("label"), "learned_group", "group_no", "x", "y")
    write_table(labelled, f"{out}/map")
    return written(spark, G.table_briefings(seated, cols), "briefings", f"{out}/briefings")


def event_discussion_plan(
    spark: SparkSession, root: str, k: int = 5, scaling: float = 0.1, out: str | None = None
) -> DataFrame:
    """From raw guest lists to discussion groups, for every scheduled event.

    Checked-in guests are resolved on their event's mailing list; each member found joins
    once, with name and employer from the current record and interests from the latest
    survey answer. Guests without a member drop out. Writes the attendee table with its groups.
    """
    guests = guests_by_list(spark, root).where(F.col("checked_in") & F.col("member_id").isNotNull())
    present = guests.select("event_id", "list_id", "member_id").distinct()
    members = master_keys(table(spark, root, "list_members")).select(
        "list_id", "member_id", "first_name", "last_name", "company", F.col("email_address").alias("_key")
    )
    people = with_interests(present.join(members, ["list_id", "member_id"]), table(spark, root, "survey_responses"))
    people = people.drop("_key", "list_id", "has_profile").withColumnRenamed("member_id", "attendee_id")
    plan = _grouped(materialize(people), k, scaling).withColumnRenamed("attendee_id", "member_id")
    return written(
        spark,
        plan.select(
            "event_id", "member_id", "first_name", "last_name", "company", *TOPIC_OPTIONS, "company_dissimilarity",
            "group_no",
        ),
        "event_discussion_plan", out,
    )


def group_settings_comparison(
    spark: SparkSession, root: str, group_counts=(3, 5, 8), company_weights=(0.0, 0.1, 0.3)
) -> DataFrame:
    """Compare group counts and company weights per event, so organisers can choose both before grouping.

    For each setting: group sizes, how much groups share interests, and how many pairs of
    colleagues end up together. All weights of a group count are clustered in one run.
    """
    att = _attendees(spark, root)
    cols = G.topic_columns(att)
    weights = F.array(*[F.lit(float(w)) for w in company_weights])
    labelled = G.company_spread(att, 1.0).withColumn("company_weight", F.explode(weights))
    people = materialize(
        labelled.withColumn("company_dissimilarity", F.col("company_dissimilarity") * F.col("company_weight"))
        .withColumn("features", G.feature_vector(cols))
        .withColumn("event_id", F.struct("event_id", "company_weight"))
        .select("attendee_id", "event_id", "company", "features", *cols)
    )
    reports = []
    for k in group_counts:
        groups = C.kmeans_per_event(people, dim=len(cols) + 1, k=int(k))
        report = G.grouping_quality(people.join(groups, ["attendee_id", "event_id"]), cols, ["event_id"])
        reports.append(report.select("event_id.*", F.lit(int(k)).alias("group_count"), *report.columns[1:]))
    return reduce(DataFrame.unionByName, reports)
