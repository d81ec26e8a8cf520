import random


from convene.functions.dates import parse_sheet_time
from convene.operators import events as E
from convene.operators.graph import address_clusters, connected_components
from convene.operators.orders import approx_event_buyers
from convene.plans.identity import guest_list_member_ids


def test_a_long_chain_in_random_order_is_one_component(spark):
    ids = list(range(1000))
    random.Random(4).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (2000, 2001), (3000, 3000), (None, 1)], "a long, b long")
    sizes = {r["component"]: r["count"] for r in connected_components(links).groupBy("component").count().collect()}
    assert sizes == {0: 1000, 2000: 2, 3000: 1}


def test_records_are_clustered_through_other_records(spark):
    rows = [("l", "m3", "A@x", {"EMAIL2": "b@x"}), ("l", "m2", "b@x", {}), ("l", "m1", "c@x", {"EMAIL2": "B@x"})]
    rows += [("l", "m4", None, {"EMAIL2": ""}), ("k", "m2", "a@x", {}), rows[0]]
    current = spark.createDataFrame(rows, "list_id string, member_id string, email_address string, merge_fields map<string,string>")
    got = {(r["list_id"], r["member_id"]): (r["cluster_id"], r["cluster_size"]) for r in address_clusters(current).collect()}
    assert got == {
        ("l", "m1"): ("m1", 3), ("l", "m2"): ("m1", 3), ("l", "m3"): ("m1", 3), ("l", "m4"): ("m4", 1), ("k", "m2"): ("m2", 1),
    }
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_a_time_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("1/2/2018 3:04:05",), ("1/2/2018 3:04:05\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_sheet_time("t")).collect()] == [False, True]


def test_an_empty_address_is_a_buyer(spark):
    line = [{"line_id": "1", "product_id": "p", "product_title": "SUN, DEC 17TH - Night - Full", "quantity": 1, "price": 1.0}]
    rows = [(i, {"email_address": e}, line) for i, e in enumerate(["", "a", "b", "A", None])]
    kind = (
        "order_id long, customer struct<email_address: string>, "
        "lines array<struct<line_id: string, product_id: string, product_title: string, quantity: int, price: double>>"
    )
    assert approx_event_buyers(spark.createDataFrame(rows, kind)).first()["est_buyers"] == 3


def test_resolving_guests_always_writes_its_audits(spark, sf0001):
    import glob

    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).removeprefix("file:")
    before = set(glob.glob(f"{root}/guest_list_member_ids-*/*"))
    guest_list_member_ids(spark, sf0001)
    new = {p.rsplit("/", 1)[1] for p in set(glob.glob(f"{root}/guest_list_member_ids-*/*")) - before}
    assert new == {"candidates", "duplicate_keys", "fanout"}


def test_suggestions_move_each_membership_once(spark):
    # Made-up members and events.
    goes = [("a", "D1", "Old"), ("a", "D2", "Next"), ("b", "D1", "Old"), ("c", "D2", "Next"), ("d", "D3", "Other")]
    goes = spark.createDataFrame(goes, "member_id string, date_label string, event_name string")
    upcoming = spark.createDataFrame([("D2", "Next"), ("D4", "Empty")], "date_label string, event_name string")
    found = E.suggestions(goes, upcoming)
    assert [tuple(r) for r in found.select("member_id", "date_label", "event_name", "score").collect()] == [("b", "D2", "Next", 0.5)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(member_id") == 1
