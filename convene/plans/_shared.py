"""Parameters and helpers shared by the jobs."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession

from convene.operators import identity as I
from convene.session import work_path
from convene.sources.tables import read_table, write_and_read, write_table

# Default mailing list, event and document of the jobs' parameters.
DEFAULT_LIST = "c41f0a9e27"
DEFAULT_EVENT_DATE = "2017-12-17"
DEFAULT_EVENT_NAME = "Payments Risk Night"
DEFAULT_SURVEY_FILE = "doc-7Qm2vXa91LkPz0RtYw3s"
DEFAULT_ROLE = "commenter"

_DATE_PARAM = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z")


def check_event_date(event_date: str) -> str:
    """Reject an event date parameter that is not a real ``yyyy-M-d`` date."""
    if not isinstance(event_date, str) or not _DATE_PARAM.match(event_date):
        raise ValueError(f"event date must read YYYY-MM-DD: {event_date!r}")
    y, m, d = (int(p) for p in event_date.split("-"))
    try:
        datetime.date(y, m, d)
    except ValueError as err:
        raise ValueError(f"event date is not a calendar date: {event_date!r}") from err
    return event_date


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def written(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write ``df`` to ``out`` (or a new folder in the checkpoint folder) and return the written table."""
    return write_and_read(spark, df, out or work_path(spark, name))


def audited(
    spark: SparkSession, root: str, candidates: DataFrame, out: str, list_id: str | None = None,
    tiers: tuple[str, ...] = I.TIERS,
) -> DataFrame:
    """Write the candidates of a run and its audits, and return the written candidates.

    Members are joined once; the fan-out audit and the result both read ``<out>/candidates``.
    """
    found = write_and_read(spark, candidates, f"{out}/candidates")
    write_table(I.duplicate_key_values(table(spark, root, "list_members"), list_id), f"{out}/duplicate_keys")
    write_table(I.fanout_audit(found, tiers), f"{out}/fanout")
    return found
