"""The interest survey: typed responses, topic encodings and each person's latest profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import parse_sheet_time, split_topics
from convene.operators.common import latest_per_key


# Topic flag columns of an attendee table and the survey option each one stands for.
TOPIC_OPTIONS = {
    "topic_fraud": "Fraud",
    "topic_payments": "Payments",
    "topic_identity": "Identity",
    "topic_policy": "Policy",
    "topic_machine_learning": "Machine learning",
    "topic_chargebacks": "Chargebacks",
    "topic_compliance": "Compliance",
    "topic_online_risk": "Online risk",
}


def typed_responses(raw: DataFrame) -> DataFrame:
    """One row per distinct ``row_id`` with parsed time, topic list and import flag."""
    return typed_rows(raw.dropDuplicates(["row_id"]))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Responses with parsed time, topic list and import flag, repeated rows included."""
    return raw.select(
        "row_id",
        "submitted_at",
        parse_sheet_time("submitted_at").alias("submitted_ts"),
        "email_address",
        "first_name",
        "last_name",
        split_topics("topics_answer").alias("topics"),
        (F.col("imported_flag") == "yes").alias("imported"),
    )


def topic_matrix(typed: DataFrame) -> DataFrame:
    """Multi-hot encoding in long form: one row per response and topic it names."""
    return typed.select(
        "row_id", F.lower("email_address").alias("email_address"), F.explode("topics").alias("topic")
    )


def person_key(email) -> F.Column:
    """The person key of a response: the lowercased, untrimmed address."""
    return F.lower(email)


def latest_responses(typed: DataFrame) -> DataFrame:
    """Each person's latest response: readable times beat unreadable ones, ties to the highest row id.

    Null addresses are dropped and '' forms one group. Repeated rows do no harm.
    """
    keyed = typed.where(F.col("email_address").isNotNull()).withColumn("_key", person_key(F.col("email_address")))
    order = [F.col("submitted_ts").desc_nulls_last(), F.col("row_id").desc()]
    return latest_per_key(keyed, ["_key"], order).drop("_key")


def latest_profiles(typed: DataFrame) -> DataFrame:
    """Each person's latest response as a profile, with topics sorted by code point."""
    return latest_responses(typed).select(
        person_key(F.col("email_address")).alias("email_address"),
        "first_name",
        "last_name",
        F.col("submitted_at").alias("survey_timestamp"),
        F.array_sort("topics").alias("topics"),
    )


def with_interests(people: DataFrame, responses: DataFrame) -> DataFrame:
    """``people`` with ``has_profile`` and a 0/1 flag per topic, from the latest survey answer of address ``_key``."""
    profiles = latest_profiles(typed_rows(responses)).select(
        F.col("email_address").alias("_key"), "topics", F.lit(True).alias("_has")
    )
    flags = [
        F.coalesce(F.array_contains("topics", option), F.lit(False)).cast("int").alias(col)
        for col, option in TOPIC_OPTIONS.items()
    ]
    return people.join(profiles, "_key", "left").select(
        *[people[c] for c in people.columns], F.coalesce(F.col("_has"), F.lit(False)).alias("has_profile"), *flags
    )


def resubmissions(typed: DataFrame) -> DataFrame:
    """People with at least two responses, with their count and first and last readable times."""
    keyed = typed.withColumn("_key", F.nullif(person_key(F.col("email_address")), F.lit("")))
    return (
        keyed.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.min("submitted_ts").alias("first_ts"),
            F.max("submitted_ts").alias("last_ts"),
        )
        .where(F.col("n_responses") >= 2)
        .withColumnRenamed("_key", "email_address")
    )


def monthly_topics(typed: DataFrame) -> DataFrame:
    """Responses naming each topic per calendar month; unreadable times are left out."""
    dated = typed.where(F.col("submitted_ts").isNotNull())
    return (
        dated.select(F.trunc(F.to_date("submitted_ts"), "month").alias("month"), F.explode("topics").alias("topic"))
        .groupBy("month", "topic")
        .agg(F.count(F.lit(1)).alias("n_responses"))
    )


def topic_pairs(topics_col: str = "topics"):
    """Ordered pairs (a, b), a before b, of a row's sorted distinct topics, built within the row."""
    t = F.col(topics_col)
    return F.flatten(
        F.transform(
            t,
            lambda x, i: F.transform(
                F.slice(t, i + 2, F.greatest(F.size(t) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("topic_a"), y.alias("topic_b")),
            ),
        )
    )


def cooccurrence(profiles: DataFrame) -> DataFrame:
    """Profiles naming both topics of each pair, counted per pair (topics sorted in each profile)."""
    pairs = profiles.select(F.explode(topic_pairs("topics")).alias("p"))
    return pairs.groupBy(F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("n_people")
    )


def approx_topic_people(typed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Sketched number of distinct people naming each topic (exact while the sketch holds every value)."""
    keyed = typed.withColumn("_key", F.nullif(person_key(F.col("email_address")), F.lit(""))).where(
        F.col("_key").isNotNull()
    )
    return (
        keyed.select("_key", F.explode("topics").alias("topic"))
        .groupBy("topic")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_key", lg_k)).cast("double").alias("est_people"))
    )


def interest_by_company(profiles: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct subscribed members per (company, topic) from their latest survey profile."""
    members = roster.where(F.col("company").isNotNull() & (F.col("company") != "")).select(
        "member_id", "company", F.col("email_address").alias("_key")
    )
    prof = profiles.select(F.col("email_address").alias("_key"), F.explode("topics").alias("topic"))
    joined = members.join(prof, "_key", "inner")
    return joined.groupBy("company", "topic").agg(F.count_distinct("member_id").alias("n_members"))


def topic_vocabulary(typed: DataFrame) -> list[str]:
    """Distinct topics over all responses, sorted; the wide encoding's column list."""
    return [r.topic for r in typed.select(F.explode("topics").alias("topic")).distinct().orderBy("topic").collect()]


def encode_topics_wide(typed: DataFrame, prefix: str = "Topic: ", vocabulary: list[str] | None = None) -> DataFrame:
    """Append one 0/1 column per topic of the vocabulary (by default every topic named by any response).

    The vocabulary is the one piece of data brought to the driver, one string
    per distinct topic; a response's row is then encoded in place. Topic names
    that differ only in case would clash as column names and are rejected.
    """
    vocab = vocabulary if vocabulary is not None else topic_vocabulary(typed)
    lowered = [v.lower() for v in vocab]
    if len(set(lowered)) != len(lowered):
        raise ValueError("topics differing only in case cannot all become columns; use the long form")
    flags = [F.array_contains("topics", v).cast("int").alias(f"{prefix}{v}") for v in vocab]
    return typed.select("*", *flags)
