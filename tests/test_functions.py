"""Hand-worked cases for the column functions."""

import datetime

import pytest
from pyspark.sql import functions as F

from convene.functions import date_label, parse_event_date, parse_sheet_time, split_topics, title_parts


@pytest.mark.parametrize(
    "text,label",
    [
        ("2017-12-17", "SUN, DEC 17TH"),
        ("2017-12-21", "THU, DEC 21ST"),
        ("2017-12-22", "FRI, DEC 22ND"),
        ("2017-12-23", "SAT, DEC 23RD"),
        ("2017-12-31", "SUN, DEC 31ST"),
        ("2018-1-2", "TUE, JAN 2ND"),
        ("2018-01-11", "THU, JAN 11TH"),
        ("2018-01-12", "FRI, JAN 12TH"),
        ("2018-01-13", "SAT, JAN 13TH"),
        ("2023-12-17", "SUN, DEC 17TH"),
        ("12/17/2017", None),
        ("2018-02-30", None),
        ("20171-12-07", None),
    ],
)
def test_date_label(spark, text, label):
    row = spark.createDataFrame([(text,)], "d string").select(date_label(parse_event_date("d"))).first()
    assert row[0] == label


@pytest.mark.parametrize(
    "title,parts",
    [
        ("SUN, DEC 17TH - Fraud Night - General", ("SUN, DEC 17TH", "Fraud Night", "General")),
        ("SUN, DEC 17TH - Trust - Safety - VIP", ("SUN, DEC 17TH", "Trust - Safety", "VIP")),
        ("SUN, DEC 17TH - Co-op Forum - VIP", ("SUN, DEC 17TH", "Co-op Forum", "VIP")),
        ("Sun, Dec 17th - X - Y", ("Sun, Dec 17th", "X", "Y")),
        ("12-17 - Fraud Night - VIP", (None, None, None)),
        ("Donation", (None, None, None)),
        ("Membership Dues 2018", (None, None, None)),
        ("A - - B", (None, None, None)),
        ("A -  - B", ("A", "", "B")),
        (None, (None, None, None)),
    ],
)
def test_title_parts(spark, title, parts):
    p = spark.createDataFrame([(title,)], "t string").select(title_parts("t").alias("p")).select("p.*").first()
    assert tuple(p) == parts


def test_title_parts_long_title_is_whole(spark):
    name = " - ".join(["Part"] * 5000)
    title = f"MON, JAN 1ST - {name} - VIP"
    p = spark.createDataFrame([(title,)], "t string").select(title_parts("t").alias("p")).select("p.*").first()
    assert tuple(p) == ("MON, JAN 1ST", name, "VIP")


@pytest.mark.parametrize(
    "text,ts",
    [
        ("9/30/2017 9:00:00", datetime.datetime(2017, 9, 30, 9, 0, 0)),
        ("10/1/2017 23:59:59", datetime.datetime(2017, 10, 1, 23, 59, 59)),
        ("2/29/2017 1:00:00", None),
        ("1/1/2017 24:00:00", None),
        ("1/1/2017 10:59:60", None),
        ("2017-01-01 10:00", None),
        ("", None),
    ],
)
def test_sheet_time(spark, text, ts):
    row = spark.createDataFrame([(text,)], "s string").select(parse_sheet_time("s")).first()
    assert row[0] == ts


def test_sheet_time_orders_numerically(spark):
    df = spark.createDataFrame([("9/30/2017 9:00:00",), ("10/1/2017 9:00:00",)], "s string")
    latest = df.orderBy(parse_sheet_time("s").desc()).first()[0]
    assert latest == "10/1/2017 9:00:00"


@pytest.mark.parametrize(
    "answer,topics",
    [
        ("Fraud, Policy", ["Fraud", "Policy"]),
        ("Payments, Payments", ["Payments"]),
        ("AML, KYC, Fraud", ["AML", "KYC", "Fraud"]),
        ("fraud, Fraud", ["fraud", "Fraud"]),
        (", x, ,  y", ["x", " y"]),
        ("", []),
        (None, []),
    ],
)
def test_split_topics(spark, answer, topics):
    row = spark.createDataFrame([(answer,)], "a string").select(split_topics(F.col("a"))).first()
    assert row[0] == topics
