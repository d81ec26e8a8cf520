"""Readers for exports in their delivery formats: JSON records (optionally in page envelopes) and sheet CSV.

Each reader applies the declared schema of the table it delivers, so the
result has exactly the columns and types of the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convene.sources.schemas import SCHEMAS

# Timestamps in JSON exports keep microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Sheets never contain this character; naming it as the null marker lets a
# quoted empty cell read as '' while an empty unquoted cell reads as null.
NO_NULL_MARKER = "\u0000"


def read_json_export(spark: SparkSession, path: str, name: str, envelope: str | None = None) -> DataFrame:
    """Read JSON-lines records of table ``name``; with ``envelope``, each line is a page holding an array of records.

    Numbers and nested values inside a string map arrive as their JSON text.
    """
    schema = SCHEMAS[name]
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if envelope is None:
        return reader.schema(schema).json(path)
    paged = T.StructType([T.StructField(envelope, T.ArrayType(schema, True), True)])
    return reader.schema(paged).json(path).select(F.inline(envelope)).select(*schema.names)


def write_json_export(df: DataFrame, path: str) -> None:
    """Write records as JSON lines to a new folder (never overwriting)."""
    df.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_sheet_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a sheet exported as CSV with a header row, quoted cells and cells spanning lines.

    A quoted empty cell stays '' and an empty unquoted cell reads as null, so
    blanks and missing values stay apart. Multi-line cells keep each file in one
    task; large sheets should arrive as several files.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", NO_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_sheet_csv(df: DataFrame, path: str) -> None:
    """Write a sheet as CSV with a header; '' is written quoted, null as an empty cell, spaces kept."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
