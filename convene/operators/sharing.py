"""Document sharing: validating share requests and building the grant outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roles a document can be shared with.
VALID_ROLES = ("writer", "commenter", "reader")


def classify_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request id with ``reason``: null when valid, 'bad_role' or 'no_address'."""
    reason = (
        F.when(~F.coalesce(F.col("role").isin(*VALID_ROLES), F.lit(False)), F.lit("bad_role"))
        .when(F.col("email_address").isNull(), F.lit("no_address"))
    )
    return requests.dropDuplicates(["request_id"]).withColumn("reason", reason)


def grants(valid: DataFrame) -> DataFrame:
    """The outbox: one user grant per valid request; repeated addresses are not merged."""
    return valid.select("request_id", "file_id", F.lit("user").alias("grant_type"), "role", "email_address")


def grants_for(addresses: DataFrame, file_id: str, role: str) -> DataFrame:
    """One user grant of ``role`` on ``file_id`` per distinct address; the role is checked first."""
    if role not in VALID_ROLES:
        raise ValueError(f"role must be one of {', '.join(VALID_ROLES)}: {role!r}")
    return addresses.select("email_address").distinct().select(
        "email_address", F.lit(file_id).alias("file_id"), F.lit("user").alias("grant_type"), F.lit(role).alias("role")
    )
