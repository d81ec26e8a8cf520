"""Discussion groups: topic features, company features, group summaries and group splitting."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convene.operators.common import spread_rank
from convene.session import checkpoint_root

TOPIC_PREFIX = "topic_"
IGNORED_TOPICS = ("topic_online_risk",)
SPLIT_SEED = 888

# Topic flags summed into the stand-in group label used when no learned groups exist.
STAND_IN_TOPICS = ("topic_fraud", "topic_payments", "topic_identity", "topic_policy", "topic_machine_learning")


def topic_columns(df: DataFrame, prefix: str = TOPIC_PREFIX, ignore=IGNORED_TOPICS) -> list[str]:
    """Feature columns: every column whose name contains ``prefix``, minus ignored ones (absent ones are fine)."""
    ignore = set(ignore or ())
    return [c for c in df.columns if prefix in c and c not in ignore]


def stand_in_groups(attendees: DataFrame) -> DataFrame:
    """Attendees with ``group_no`` = 1 + the sum of five topic flags (labels 1 to 6)."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in STAND_IN_TOPICS])
    return attendees.withColumn("group_no", (F.lit(1) + total).cast("int"))


def topic_features_long(attendees: DataFrame, cols: list[str]) -> DataFrame:
    """One row per attendee and feature column: (attendee_id, event_id, topic, flag)."""
    return attendees.select("attendee_id", "event_id", *cols).unpivot(
        ["attendee_id", "event_id"], cols, "topic", "flag"
    )


def company_indicators(attendees: DataFrame) -> DataFrame:
    """Index of each attendee's company among its event's distinct non-null companies, in code-point order.

    Distinct companies are found by aggregation first, so the window only sorts
    each event's distinct companies, not its attendees.
    """
    comps = attendees.where(F.col("company").isNotNull()).select("event_id", "company").distinct()
    w = Window.partitionBy("event_id").orderBy("company")
    indexed = comps.select(
        "event_id", "company",
        (F.row_number().over(w) - 1).cast("int").alias("company_index"),
        F.count(F.lit(1)).over(Window.partitionBy("event_id")).cast("int").alias("_n"),
    )
    per_event = indexed.select("event_id", F.col("_n").alias("n_companies")).distinct()
    out = attendees.join(indexed.drop("_n"), ["event_id", "company"], "left").join(per_event, "event_id", "left")
    return out.select(
        "attendee_id", "event_id", "company", "company_index",
        F.coalesce("n_companies", F.lit(0)).cast("int").alias("n_companies"),
    )


def company_count(attendees: DataFrame) -> DataFrame:
    """Per event: attendees and distinct companies, a missing company counting as one more value."""
    has_null = F.max(F.col("company").isNull().cast("int"))
    return attendees.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_attendees"),
        (F.count_distinct("company") + has_null).cast("long").alias("n_companies"),
    )


def company_spread(attendees: DataFrame, scaling: float = 0.1, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``company_dissimilarity`` = scaling x a label in 0..n_c-1 spread evenly among colleagues.

    n_c counts the event's distinct companies (null as one). Colleagues (same
    event and company, nulls together) are numbered in a seeded order and take
    labels round-robin, so they get distinct labels until labels run out and
    each label is used floor(m/n_c) or ceil(m/n_c) times. Numbering uses
    ``spread_rank``, so one large company is not ranked by a single task.
    """
    n_c = company_count(attendees).select("event_id", F.col("n_companies").alias("_nc"))
    ranked = spread_rank(attendees, ["event_id", "company"], "attendee_id", seed, rank_col="_r", size_col="_m")
    with_nc = ranked.join(n_c, "event_id")
    label = F.pmod(F.col("_r") - 1, F.col("_nc"))
    return with_nc.select(*attendees.columns, (F.lit(scaling) * label).alias("company_dissimilarity"))


def feature_vector(cols: list[str], extra: str = "company_dissimilarity") -> Column:
    """The grouping feature vector: topic flags then the company value, as doubles, unscaled."""
    return F.array(*[F.col(c).cast("double") for c in [*cols, extra]])


def group_sizes(grouped: DataFrame) -> DataFrame:
    """Size of each non-empty group per event."""
    return grouped.groupBy("event_id", "group_no").agg(F.count(F.lit(1)).alias("n"))


def topic_popularity(grouped: DataFrame, cols: list[str]) -> DataFrame:
    """Per (event, group, topic): ``pct`` = 100 x the mean flag, plus the exact count behind it.

    Flags are summed per group first; the long form is built from the sums.
    """
    sums = grouped.groupBy("event_id", "group_no").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(c)).cast("long").alias(c) for c in cols]
    )
    long = sums.unpivot(["event_id", "group_no", "_n"], cols, "topic", "_s")
    return long.select(
        "event_id", "group_no", "topic", (F.lit(100.0) * F.col("_s") / F.col("_n")).alias("pct"), "_s", "_n"
    )


def top_topics(popularity: DataFrame) -> DataFrame:
    """Flag each group's top topics and each topic's top groups, ties included.

    ``pct`` is one correctly rounded division of integers, so equal fractions
    give equal values and distinct fractions of realistic sizes never collide.
    """
    in_group = F.max("pct").over(Window.partitionBy("event_id", "group_no"))
    in_topic = F.max("pct").over(Window.partitionBy("event_id", "topic"))
    return popularity.select(
        "event_id", "group_no", "topic", "pct",
        (F.col("pct") == in_group).alias("top_in_group"), (F.col("pct") == in_topic).alias("top_in_topic"),
    )


def split_groups(grouped: DataFrame, labels, seed: int = SPLIT_SEED) -> DataFrame:
    """Split several groups at once, named by their original labels, per event.

    New label = old label + number of split labels below it + 1 if the row
    moves. Of the m rows of a split label, m/2 rounded half to even move, chosen
    in a seeded, repeatable order. Labels absent from an event still shift
    higher labels; an empty set changes nothing.
    """
    split = sorted(set(int(x) for x in labels))
    if not split:
        return grouped
    old = F.col("group_no")
    below = reduce(lambda a, b: a + b, [F.when(old > F.lit(s), 1).otherwise(0) for s in split])
    chosen = grouped.where(old.isin(*split))
    rest = grouped.where(~old.isin(*split)).withColumn("group_no", (old + below).cast("int"))
    ranked = spread_rank(chosen, ["event_id", "group_no"], "attendee_id", seed, rank_col="_r", size_col="_m")
    moved = (F.col("_r") <= F.bround(F.col("_m") / 2.0, 0)).cast("int")
    split_rows = ranked.withColumn("group_no", (old + below + moved).cast("int")).select(*grouped.columns)
    return rest.select(*grouped.columns).unionByName(split_rows)


def split_group(grouped: DataFrame, g: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Split group ``g`` of each event into random halves, shifting higher labels up by one."""
    return split_groups(grouped, [g], seed)


# Path steps that, with the original label, form the buckets in which final groups are numbered.
PREFIX_STEPS = 6


def balanced_sizes(sizes: DataFrame, max_size: int) -> DataFrame:
    """Final group sizes after repeatedly splitting each event's largest group until none exceeds ``max_size``."""
    return _split_leaves(sizes, max_size).select("event_id", "group_no", "n")


def split_to_size(grouped: DataFrame, max_size: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Split every group until none exceeds ``max_size``; the groups before it stay as ``learned_group``.

    Members are numbered once within their group, in a seeded order. The number and the
    group's size tell which way a member goes at every split, so all splits happen in one pass.
    """
    leaves = _split_leaves(group_sizes(grouped), max_size)
    ranked = spread_rank(grouped, ["event_id", "group_no"], "attendee_id", seed, rank_col="_r", size_col="_m")

    @F.pandas_udf("long")
    def first_of_table(number: pd.Series, size: pd.Series) -> pd.Series:
        """The lowest number among those who end up in the same final group."""
        number, size = number.to_numpy(), size.to_numpy()
        first = np.ones_like(number)
        while (split := size > max_size).any():
            half = np.rint(size / 2).astype(np.int64)
            stays = number >= first + half
            first = np.where(split & stays, first + half, first)
            size = np.where(split, np.where(stays, size - half, half), size)
        return pd.Series(first)

    placed = ranked.withColumn("_first", first_of_table("_r", "_m")).withColumnRenamed("group_no", "_g")
    kept = [F.col("_g").alias("learned_group") if c == "group_no" else F.col(c) for c in grouped.columns]
    return placed.join(leaves.drop("n", "_path"), ["event_id", "_g", "_first"]).select(*kept, "group_no")


def _split_leaves(sizes: DataFrame, max_size: int) -> DataFrame:
    """Final groups (``event_id, _g, _path, _first, group_no, n``) with the group and the splits each one comes from.

    ``_first`` is the lowest number of its members, who are numbered from 1 within the group ``_g``; at every
    split the lower half moves.

    A split of a group of m gives m - h and h (h = m/2 rounded half to even)
    in its place and never touches other groups, so the final state is each
    original group's binary split tree, leaves in order; the order in which
    groups are split does not matter. The trees are grown level by level on
    the (small) table of group sizes, never on attendee rows.
    """
    if max_size < 1:
        raise ValueError(f"a group must be allowed to hold someone: max_size={max_size}")
    checkpoint_root(sizes.sparkSession)
    nodes = sizes.select(
        "event_id", F.col("group_no").alias("_g"), F.array().cast("array<int>").alias("_path"),
        F.lit(1).cast("long").alias("_first"), F.col("n").cast("long"),
    )
    n, h = F.col("n"), F.bround(F.col("n") / 2.0, 0).cast("long")

    def node(path: Column, first: Column, size: Column) -> Column:
        return F.struct(path.alias("_path"), first.alias("_first"), size.alias("n"))

    stay = node(F.concat("_path", F.array(F.lit(0))), F.col("_first") + h, n - h)
    move = node(F.concat("_path", F.array(F.lit(1))), F.col("_first"), h)
    same = node(F.col("_path"), F.col("_first"), n)
    while nodes.where(n > max_size).limit(1).count() > 0:
        parts = F.explode(F.when(n > max_size, F.array(stay, move)).otherwise(F.array(same))).alias("c")
        # Dealt anew, so that the number of tasks follows the number of groups, not that of levels.
        nodes = nodes.select("event_id", "_g", parts).select("event_id", "_g", "c.*").repartition("event_id", "_g", "_path")
        nodes = nodes.checkpoint()
    # Number the leaves in (original group, path) order without sorting a whole event in
    # one task: a bucket is the original group plus the first path steps, which keeps
    # the order; leaves are numbered inside buckets and buckets offset by running sums.
    bucket = F.struct(F.col("_g"), F.slice(F.concat("_path", F.array_repeat(F.lit(0), PREFIX_STEPS)), 1, PREFIX_STEPS))
    nodes = nodes.withColumn("_b", bucket)
    inner = nodes.withColumn("_r", F.row_number().over(Window.partitionBy("event_id", "_b").orderBy("_path")))
    sizes_b = nodes.groupBy("event_id", "_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes_b.withColumn(
        "_off",
        F.coalesce(F.sum("_c").over(Window.partitionBy("event_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("event_id", "_b", "_off")
    return inner.join(offsets, ["event_id", "_b"]).select(
        "event_id", "_g", "_path", "_first", (F.col("_off") + F.col("_r")).cast("int").alias("group_no"), "n"
    )


def company_mixing(grouped: DataFrame) -> DataFrame:
    """Per (event, group): size, distinct companies (null as one) and the largest same-company count."""
    per_company = grouped.groupBy("event_id", "group_no", "company").agg(F.count(F.lit(1)).alias("_c"))
    return per_company.groupBy("event_id", "group_no").agg(
        F.sum("_c").cast("long").alias("n"),
        F.count(F.lit(1)).alias("n_companies"),
        F.coalesce(F.max(F.when(F.col("company").isNotNull(), F.col("_c"))), F.lit(0)).cast("long").alias(
            "max_same_company"
        ),
    )


def table_briefings(seated: DataFrame, cols: list[str]) -> DataFrame:
    """Who sits at each table and what interests them, from ``split_to_size`` output.

    A table holds a few people, whose ids are listed. ``top_topics`` compares whole counts, so all ties are kept.
    """
    tables = seated.groupBy("event_id", "group_no").agg(
        F.min("learned_group").alias("learned_group"),
        F.sort_array(F.collect_list("attendee_id")).alias("attendee_ids"),
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct("company") + F.max(F.col("company").isNull().cast("int"))).cast("long").alias("n_companies"),
        F.array(*[F.struct(F.lit(c).alias("topic"), F.sum(c).alias("s")) for c in sorted(cols)]).alias("_topics"),
    )
    most = F.array_max(F.transform("_topics", lambda t: t["s"]))
    shares = F.transform("_topics", lambda t: F.struct(t["topic"], F.lit(100.0) * t["s"] / F.col("n")))
    top = F.transform(F.filter("_topics", lambda t: t["s"] == F.col("_most")), lambda t: t["topic"])
    return tables.withColumn("_most", most).select(
        "event_id", "group_no", "learned_group", "attendee_ids", "n", "n_companies",
        F.map_from_entries(shares).alias("topic_pct"), top.alias("top_topics"),
    )


def attendee_label(first: str = "first_name", last: str = "last_name") -> Column:
    """'First Last', null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))



def company_distance_summary(attendees: DataFrame) -> DataFrame:
    """Per event: attendee pairs at company distance 0 (colleagues, nulls together) and 1.

    Counted from company sizes (m colleagues make m(m-1)/2 pairs), so the pairs
    themselves are never formed.
    """
    per_company = attendees.groupBy("event_id", "company").agg(F.count(F.lit(1)).alias("_m"))
    per_event = per_company.groupBy("event_id").agg(
        F.sum("_m").cast("long").alias("n_attendees"),
        F.sum(F.expr("_m * (_m - 1) div 2")).alias("n_same"),
    )
    pairs = F.expr("n_attendees * (n_attendees - 1) div 2")
    return per_event.select(
        "event_id", "n_attendees", pairs.alias("n_pairs"), F.col("n_same").alias("n_distance_0"),
        (pairs - F.col("n_same")).alias("n_distance_1"),
    )


def colleague_counts(grouped: DataFrame) -> DataFrame:
    """Per (event, group, non-null company) with two or more attendees: colleagues and their pair count."""
    per = grouped.where(F.col("company").isNotNull()).groupBy("event_id", "group_no", "company").agg(
        F.count(F.lit(1)).alias("n_colleagues"), F.min("attendee_id").alias("first_attendee")
    )
    return per.where(F.col("n_colleagues") >= 2).select(
        "event_id", "group_no", "company", "n_colleagues",
        F.expr("n_colleagues * (n_colleagues - 1) div 2").alias("n_pairs"), "first_attendee",
    )


def encode_company_wide(indicators: DataFrame, max_companies: int) -> DataFrame:
    """Wide one-hot company columns ``company_0 .. company_{n-1}`` from ``company_indicators`` output.

    ``max_companies`` sets the number of columns; an event with more distinct
    companies is an error rather than a silent truncation.
    """
    too_many = indicators.where(F.col("n_companies") > max_companies).limit(1).count()
    if too_many:
        raise ValueError(f"an event has more than {max_companies} companies; use company_index instead")
    cols = [
        F.coalesce((F.col("company_index") == i).cast("int"), F.lit(0)).alias(f"company_{i}")
        for i in range(max_companies)
    ]
    return indicators.select("attendee_id", "event_id", *cols)


def grouping_quality(grouped: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """How well a grouping serves each event: group sizes, shared interests and colleagues kept apart.

    One row per ``by`` (the event and what else tells groupings apart). ``shared_interest`` is the
    chance that two people drawn from one group (with replacement) agree on a topic, averaged over
    topics and people. ``colleagues_together`` is the share of pairs of colleagues that sit in one
    group, null where nobody has a colleague. A missing company makes no colleagues.
    """
    n = F.col("n")
    agree = reduce(lambda a, b: a + b, [F.pow(F.col(c) / n, 2) + F.pow(1 - F.col(c) / n, 2) for c in cols])
    groups = grouped.groupBy(*by, "group_no").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols])
    sizes = groups.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_groups"), F.min("n").alias("smallest_group"), F.max("n").alias("largest_group"),
        (F.sum(n * agree) / F.sum(n) / len(cols)).alias("shared_interest"),
    )
    tables = grouped.where(F.col("company").isNotNull()).groupBy(*by, "company", "group_no").agg(
        F.count(F.lit(1)).alias("m")
    )
    pairs = F.expr("m * (m - 1) div 2")
    firms = tables.groupBy(*by, "company").agg(F.sum(pairs).alias("together"), F.sum("m").alias("m"))
    mixing = firms.groupBy(*by).agg((F.sum("together") / F.nullif(F.sum(pairs), F.lit(0))).alias("colleagues_together"))
    return sizes.join(mixing, by, "left")
