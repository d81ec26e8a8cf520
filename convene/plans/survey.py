"""Jobs over the survey sheet export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import members as M
from convene.operators import survey as S
from convene.plans._shared import DEFAULT_LIST, table, written


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return S.typed_responses(table(spark, root, "survey_responses"))


def load_survey_sheet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed response table: parsed time, topic list and import flag, one row per response."""
    return written(spark, _typed(spark, root), "responses", out)


def survey_topic_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which response chose which topic, over every response."""
    return S.topic_matrix(_typed(spark, root))


def latest_survey_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The finished survey table: each person's latest response and its chosen topics."""
    return S.latest_profiles(S.typed_rows(table(spark, root, "survey_responses")))


def survey_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """People who answered more than once, with how often and over what period."""
    return S.resubmissions(_typed(spark, root))


def survey_topic_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Responses naming each topic per calendar month."""
    return S.monthly_topics(_typed(spark, root))


def topic_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many people's latest answers name both topics of each pair."""
    return S.cooccurrence(latest_survey_profiles(spark, root))


def approx_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketched number of distinct people who ever named each topic."""
    return S.approx_topic_people(_typed(spark, root))


def topic_interest_by_company(spark: SparkSession, root: str, list_id: str = DEFAULT_LIST) -> DataFrame:
    """Subscribed members per employer interested in each topic, from their latest answers."""
    profiles = latest_survey_profiles(spark, root)
    roster = M.active_roster(table(spark, root, "list_members"), table(spark, root, "field_catalog"), list_id)
    return S.interest_by_company(profiles, roster)
