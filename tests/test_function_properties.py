"""Column functions agree with plain Python versions on generated inputs."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from convene.functions import date_label, parse_event_date, split_topics, title_parts

TITLE = re.compile(r"^([^-]*) - (.*) - (.*)$", re.S)
titles = st.text(alphabet=["A", "b", "-", " ", ",", "é"], max_size=30)


def _python_title(t):
    m = TITLE.match(t)
    return m.groups() if m else (None, None, None)


@settings(max_examples=40, deadline=None)
@given(st.lists(titles, min_size=1, max_size=40))
def test_title_parts_match_regular_expression(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [tuple(r) for r in df.select(title_parts("t").alias("p")).select("p.*").collect()]
    assert got == [_python_title(v) for v in values]


def _python_topics(answer):
    out = []
    for piece in answer.split(", "):
        if piece and piece not in out:
            out.append(piece)
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=["a", "B", ",", " ", "x"], max_size=25), min_size=1, max_size=40))
def test_split_topics_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(split_topics(F.col("a"))).collect()]
    assert got == [_python_topics(v) for v in values]


DAY_LABELS = (
    "1ST 2ND 3RD 4TH 5TH 6TH 7TH 8TH 9TH 10TH 11TH 12TH 13TH 14TH 15TH 16TH "
    "17TH 18TH 19TH 20TH 21ST 22ND 23RD 24TH 25TH 26TH 27TH 28TH 29TH 30TH 31ST"
).split()


def _python_label(d):
    return f"{d.strftime('%a, %b').upper()} {DAY_LABELS[d.day - 1]}"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2099, 12, 31)), min_size=1, max_size=40))
def test_date_label_matches_python(spark, dates):
    texts = [f"{d.year}-{d.month}-{d.day}" for d in dates]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(date_label(parse_event_date("d"))).collect()]
    assert got == [_python_label(d) for d in dates]
