"""Records out of downloaded files: JSON pages of members and orders, and CSV survey sheets.

A download holds its file's text in ``body``. Bodies can be null, cut off or an error
message; such files give no rows at all and are reported by ``unreadable_files``.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convene.operators.common import latest_per_key

# Types of the records in JSON pages. Instants are read as text, as their offsets differ.
MEMBER_RECORD = (
    "struct<id:string, email_address:string, status:string, merge_fields:map<string,string>, last_changed:string>"
)
ORDER_RECORD = (
    "struct<id:string, customer:struct<email_address:string,first_name:string,last_name:string>, "
    "lines:array<struct<id:string,product_title:string,quantity:int,price:double>>, "
    "currency_code:string, order_total:double, updated_at:string>"
)

# Sheet columns and the names they get; a sheet without the required ones is unreadable.
SHEET_COLUMNS = {
    "Timestamp": "submitted_at",
    "Email Address": "email_address",
    "First Name": "first_name",
    "Last Name": "last_name",
    "Topics": "topics_answer",
    "Imported?": "imported_flag",
    "Comments": "comments",
}
REQUIRED_COLUMNS = ("Timestamp", "Email Address")


def files_of(files: DataFrame, kind: str) -> DataFrame:
    """Downloads of one kind."""
    return files.where(F.col("kind") == kind)


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Downloads whose ``records`` could not be read, for another try."""
    return parsed.where(F.col("records").isNull()).select("file_id", "kind", "source", "received_at")


def parse_pages(files: DataFrame, field: str, record: str) -> DataFrame:
    """``files`` with ``records``: the array ``field`` of a body that is one complete JSON object, else null.

    The body is read as the only element of a JSON list. So text after the object, a second
    object or a missing end make the whole body invalid instead of giving its first records.
    """
    pages = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<struct<{field}:array<{record}>>>")
    return files.withColumn("_pages", pages).select(
        *files.columns, F.when(F.size("_pages") == 1, F.col("_pages")[0][field]).alias("records")
    )


def newest_records(parsed: DataFrame, keys: dict[str, Column], changed: str) -> DataFrame:
    """One row per key: its record with the latest ``changed`` instant, then highest file id, then last in its file.

    ``keys`` maps key columns to expressions over ``source`` and ``record``. The record stays in ``record``.
    """
    rows = parsed.select("file_id", "source", F.posexplode("records").alias("pos", "record"))
    rows = rows.where(F.col("record").isNotNull()).select(
        *[c.alias(name) for name, c in keys.items()], "record", "file_id", "pos",
        F.col("record")[changed].try_cast("timestamp").alias(changed),
    )
    order = [F.col(changed).desc_nulls_last(), F.col("file_id").desc(), F.col("pos").desc()]
    return latest_per_key(rows, list(keys), order)


def newest_sheets(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest readable download of each sheet, and all unreadable downloads.

    A download is readable if its first record names the required columns.
    """

    @F.pandas_udf("boolean")
    def readable(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: set(REQUIRED_COLUMNS) <= set(next(_cells(body), [])))

    checked = files.withColumn("_ok", readable("body"))
    newest = latest_per_key(checked.where("_ok"), ["source"], [F.col("received_at").desc(), F.col("file_id").desc()])
    return newest.select(*files.columns), checked.where(~F.col("_ok")).select("file_id", "kind", "source", "received_at")


def sheet_records(sheets: DataFrame, batch_rows: int = 10_000) -> DataFrame:
    """One row per record after the header of each sheet, numbered from 1, whatever the order of its columns.

    Blank cells are '', columns that the sheet lacks null. Empty lines are no records.
    """
    names = list(SHEET_COLUMNS.values())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sheet, body in zip(batch["source"], batch["body"]):
                records = _cells(body)
                header = next(records)
                places = [header.index(column) if column in header else None for column in SHEET_COLUMNS]
                rows = []
                for number, cells in enumerate(records, 1):
                    found = [None if at is None else cells[at] if at < len(cells) else "" for at in places]
                    rows.append((sheet, number, *found))
                    if len(rows) == batch_rows:
                        yield pd.DataFrame(rows, columns=["sheet", "record_no", *names])
                        rows = []
                yield pd.DataFrame(rows, columns=["sheet", "record_no", *names])

    texts = ", ".join(f"{name} string" for name in names)
    return sheets.select("source", "body").mapInPandas(read, f"sheet string, record_no int, {texts}")


def _cells(body: str | None) -> Iterator[list[str]]:
    """The records of CSV text as lists of cells; none for null."""
    csv.field_size_limit(sys.maxsize)
    return (cells for cells in csv.reader(io.StringIO(body or "", newline="")) if cells)
