"""Loading downloaded files: hand-written pages and sheets, whole, repeated, changed and broken."""

import datetime
import json

import pytest

from convene.plans import deliveries as P
from convene.sources.schemas import SCHEMAS


def _folder(spark, scratch, files):
    """A data folder whose downloads are (file id, kind, source, day received, body)."""
    rows = [(i, kind, source, datetime.datetime(2020, 1, day), body) for i, kind, source, day, body in files]
    spark.createDataFrame(rows, SCHEMAS["delivered_files"]).write.parquet(f"{scratch}/delivered_files.parquet")
    return scratch


# Made-up members and orders for the test.
def _member(id_, email, changed, **fields):
    return {"id": id_, "email_address": email, "status": "subscribed", "merge_fields": fields, "last_changed": changed, "stats": {"x": 1}}


def test_members_newest_record_wins_and_broken_pages_give_nothing(spark, scratch):
    page = json.dumps({"members": [
        _member("a", "Åse@x.test", "2018-01-01T12:00:00+00:00", FNAME="Åse", VISITS=12, PHONE=None),
        _member("b", "b@x.test", "2018-01-01T12:00:00+00:00"),
    ], "total_items": 2})
    later = json.dumps({"members": [
        _member("a", "old@x.test", "2018-01-01T13:30:00+02:00"),  # 11:30 UTC: older
        _member("b", "b2@x.test", "2018-01-01T14:00:00+02:00"),  # the same instant: the later file wins
        _member("b", "b3@x.test", "2018-01-01T14:00:00+02:00"),  # and in a file the later record
    ]})
    lost = json.dumps({"members": [_member("lost", "l@x.test", "2019-01-01T00:00:00+00:00")]})
    bad = [None, "", lost[:-1], lost[:-2], lost + " oops", lost + lost, f"{lost},{lost}", "503 try later", '{"members": null}', "[]", '{"error": "no"}']
    files = [(1, "members", "L", 1, page), (2, "members", "L", 1, page), (3, "members", "L", 2, later), (4, "members", "M", 2, '{"members": []}')]
    files += [(10 + i, "members", "L", 3, body) for i, body in enumerate(bad)]
    root = _folder(spark, scratch, files)
    got = {r.member_id: r for r in P.load_member_files(spark, root, f"{scratch}/out").collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].email_address == "Åse@x.test" and got["a"].list_id == "L"
    assert got["a"].merge_fields == {"FNAME": "Åse", "VISITS": "12", "PHONE": None}
    assert got["b"].email_address == "b3@x.test"
    broken = spark.read.parquet(f"{scratch}/out/unreadable")
    assert sorted(r.file_id for r in broken.collect()) == [10 + i for i in range(len(bad))]


def test_orders_keep_nested_values(spark, scratch):
    orders = [
        {"id": "1", "customer": None, "currency_code": "USD", "order_total": None, "updated_at": "2018-01-01T00:00:00+00:00", "lines": []},
        {"id": "2", "customer": {"email_address": "A@x.test", "first_name": "A", "last_name": None}, "currency_code": "EUR",
         "order_total": 7, "updated_at": "2018-01-01T00:00:00+00:00",
         "lines": [{"id": "z", "product_title": "T", "quantity": 2, "price": 3.5}, {"id": "y", "product_title": "U", "quantity": 1, "price": 0}]},
    ]
    root = _folder(spark, scratch, [(1, "orders", "tix-L", 1, json.dumps({"orders": orders}))])
    got = {r.order_id: r for r in P.load_order_files(spark, root).collect()}
    assert got["1"].customer is None and got["1"].lines == [] and got["1"].order_total is None
    assert got["2"].order_total == 7.0 and got["2"].currency == "EUR" and got["2"].customer.email_address == "A@x.test"
    assert [tuple(line) for line in got["2"].lines] == [("z", "T", 2, 3.5), ("y", "U", 1, 0.0)]


def test_sheets_with_differing_columns(spark, scratch):
    first = 'Timestamp,Email Address,Topics\r\nt0,old@x.test,""\r\n'
    newest = 'City,Email Address,Comments,Timestamp\nOslo,a@x.test,"two\r\nlines, ""quoted""",t1\n,a@x.test,,t1\n,a@x.test,,t1'
    root = _folder(spark, scratch, [
        (1, "survey", "s", 1, first), (2, "survey", "s", 2, newest), (3, "survey", "s", 3, "Service unavailable"),
        (4, "survey", "s", 3, None), (5, "survey", "other", 1, first),
    ])
    got = sorted((tuple(r) for r in P.load_survey_files(spark, root, f"{scratch}/out").collect()), key=lambda r: r[:2])
    assert got == [
        ("other", 1, "t0", "old@x.test", None, None, "", None, None),
        ("s", 1, "t1", "a@x.test", None, None, None, None, 'two\r\nlines, "quoted"'),
        ("s", 2, "t1", "a@x.test", None, None, None, None, ""),
        ("s", 3, "t1", "a@x.test", None, None, None, None, ""),
    ]
    assert {r.file_id for r in spark.read.parquet(f"{scratch}/out/unreadable").collect()} == {3, 4}


def test_members_to_remind_from_downloads(spark, scratch):
    # Made-up members, orders and answers for the test.
    day = "2018-01-01T00:00:00+00:00"
    members = [
        _member("a", "Ann@x.test", day, FNAME="Ann", COMPANY="Co"), _member("b", "b@x.test", day, TOPICSSURV="yes"),
        _member("c", "c@x.test", day), _member("d", "d@x.test", day),
    ]
    lines = [{"id": "1", "product_title": "SUN, DEC 17TH - Night - Late", "quantity": 2, "price": 3.5},
             {"id": "2", "product_title": "SUN, DEC 17TH - Night - Early", "quantity": None, "price": 1},
             {"id": "3", "product_title": "Donation", "quantity": 1, "price": 1}]
    orders = [{"id": str(i), "customer": {"email_address": who}, "lines": lines, "updated_at": day}
              for i, who in enumerate(["ann@X.test", "ANN@x.test", "b@x.test", "c@x.test", "nobody@x.test"])]
    root = _folder(spark, scratch, [
        (1, "members", "L", 1, json.dumps({"members": members})), (2, "orders", "tix-L", 1, json.dumps({"orders": orders})),
        (3, "survey", "s", 1, "Timestamp,Email Address\nt1,C@x.test\n"), (4, "orders", "tix-L", 2, "503 try later"),
    ])
    got = P.survey_list_from_downloads(spark, root, f"{scratch}/out")
    want = [("L", "a", "SUN, DEC 17TH", "Night", "ann@x.test", "Ann", None, "Co", 4)]
    assert [tuple(r) for r in got.collect()] == want
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/reminders").collect()] == want
    assert [r.file_id for r in spark.read.parquet(f"{scratch}/out/orders/unreadable").collect()] == [4]


@pytest.mark.parametrize("job", [P.load_member_files, P.load_order_files, P.load_survey_files, P.survey_list_from_downloads])
def test_nothing_delivered(spark, scratch, job):
    assert job(spark, _folder(spark, scratch, [])).count() == 0
