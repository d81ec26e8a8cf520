"""Identity resolution on a hand-worked master list and guest list."""

import datetime

from pyspark.sql import functions as F

from convene.operators import identity as I

# Made-up members and guests for the test.
MEMBERS = [
    ("m1", "L", "ann@x.test", "subscribed", {"EMAIL2": "", "FNAME": "Ann", "LNAME": "Lee"}),
    ("m2", "L", "bob@x.test", "subscribed", {"EMAIL2": "b@y.test", "FNAME": "Bob", "LNAME": "Ray"}),
    ("m3", "L", "cy@x.test", "subscribed", {"EMAIL2": "", "FNAME": "Cy", "LNAME": "Fox"}),
    ("m4", "L", "cy2@x.test", "subscribed", {"EMAIL2": "", "FNAME": "Cy", "LNAME": "Fox"}),
    ("m5", "L", "gone@x.test", "unsubscribed", {"FNAME": "Zed", "LNAME": "Zed"}),
]
GUESTS = [
    (1, "ANN@X.TEST", "Bob", "Ray"),
    (2, "B@y.test", "Zed", "Zed"),
    (3, "no@z.test", "ANN", "LEE"),
    (4, "no@z.test", "Cy", "Fox"),
    (5, "", "No", "Body"),
    (6, "cy2@x.test", "Cy", "Fox"),
    (7, None, None, None),
    (7, None, None, None),
]


def _master(spark):
    rows = [(m, l, e, s, f, datetime.datetime(2018, 1, 1)) for m, l, e, s, f in MEMBERS]
    members = spark.createDataFrame(
        rows, "member_id string, list_id string, email_address string, status string, "
        "merge_fields map<string,string>, last_changed timestamp",
    )
    return members, I.master_keys(members, "L")


def _guests(spark):
    return spark.createDataFrame(GUESTS, "guest_row_id long, email_address string, first_name string, last_name string")


def test_resolution_tiers(spark):
    _, master = _master(spark)
    got = {
        (r.guest_row_id, r.member_id, r.match_tier, r.n_candidates)
        for r in I.resolve_guests(_guests(spark), master).collect()
    }
    assert got == {
        (1, "m1", "email", 1),
        (2, "m2", "email2", 1),
        (3, "m1", "name", 1),
        (4, "m3", "name", 2),
        (5, None, None, 0),
        (6, "m4", "email", 1),
        (7, None, None, 0),
    }


def test_one_row_per_guest_row(spark):
    _, master = _master(spark)
    assert I.resolve_guests(_guests(spark), master).count() == len(GUESTS)


def test_without_name_columns_only_addresses_match(spark):
    _, master = _master(spark)
    guests = _guests(spark).drop("first_name", "last_name")
    got = {r.guest_row_id: r.match_tier for r in I.resolve_guests(guests, master).collect()}
    assert got[3] is None and got[1] == "email"


def test_duplicate_keys(spark):
    members, _ = _master(spark)
    got = {(r.key_name, r.key_value, r.n) for r in I.duplicate_key_values(members, "L").collect()}
    assert got == {("name", "cy fox", 2)}


def test_fanout_audit(spark):
    _, master = _master(spark)
    got = {r.tier: (r.n_input, r.n_joined, r.exploded) for r in I.fanout_audit(I.tier_candidates(_guests(spark), master)).collect()}
    assert got == {"email": (8, 8, False), "email2": (8, 8, False), "name": (8, 10, True)}


def test_match_rates_add_up(spark, sf001):
    from convene.plans.identity import guest_list_match_rates

    rates = guest_list_match_rates(spark, sf001)
    bad = rates.where(F.col("n_email") + F.col("n_email2") + F.col("n_name") + F.col("n_unmatched") != F.col("n_rows"))
    assert bad.count() == 0
