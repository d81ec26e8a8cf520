"""One grouping run behind every report, the roster under display names, and lists of members to remind."""

from collections import Counter, defaultdict

import pytest

from convene.operators import orders as O
from convene.plans import groups as PG
from convene.plans import members as PM

TOPICS = ["topic_chargebacks", "topic_compliance", "topic_fraud", "topic_identity", "topic_machine_learning", "topic_payments", "topic_policy"]


@pytest.fixture(scope="module")
def run(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run") / "briefings")
    return out, PG.discussion_table_briefings(spark, sf0001, out=out).collect()


def test_briefings_follow_from_the_written_groups(spark, run):
    out, briefings = run
    read = lambda name: spark.read.parquet(f"{out}/{name}").collect()
    people = {r["attendee_id"]: r for r in read("attendees")}
    learned = {r["attendee_id"]: r["group_no"] for r in read("groups")}
    places = {r["attendee_id"]: (r["learned_group"], r["group_no"]) for r in read("map")}
    assert places == {i: (learned[i], r["group_no"]) for i, r in people.items()}
    sizes = Counter((r["event_id"], r["learned_group"]) for r in people.values())
    assert {(r["event_id"], r["group_no"]): r["n"] for r in read("group_sizes")} == sizes
    tables = defaultdict(list)
    for r in people.values():
        tables[r["event_id"], r["group_no"]].append(r)
    assert len(briefings) == len(tables)
    for b in briefings:
        own = tables[b["event_id"], b["group_no"]]
        assert b["attendee_ids"] == sorted(r["attendee_id"] for r in own) and b["n"] == len(own) <= 12
        assert {b["learned_group"]} == {r["learned_group"] for r in own}
        assert b["n_companies"] == len({r["company"] for r in own})
        sums = {t: sum(r[t] for r in own) for t in TOPICS}
        assert b["topic_pct"] == pytest.approx({t: 100 * s / len(own) for t, s in sums.items()})
        assert b["top_topics"] == [t for t in TOPICS if sums[t] == max(sums.values())]


def test_reports_read_written_groups(spark, sf0001, run):
    groups = f"{run[0]}/groups"
    learned = spark.read.parquet(groups).collect()
    want = Counter((r["event_id"], r["group_no"]) for r in learned)
    for report in (PG.group_sizes, PG.group_company_mixing, PG.discussion_group_mixing):
        assert {(r["event_id"], r["group_no"]): r["n"] for r in report(spark, sf0001, groups=groups).collect()} == want
    interested = Counter()
    for r in learned:
        interested.update({(r["event_id"], r["group_no"], t): r[t] for t in TOPICS})
    topics = PG.discussion_group_topics(spark, sf0001, groups=groups).collect()
    assert {(r["event_id"], r["group_no"], r["topic"]): r["n_interested"] for r in topics} == interested
    for r in topics:
        same_group = [interested[r["event_id"], r["group_no"], t] for t in TOPICS]
        assert r["top_in_group"] == (r["n_interested"] == max(same_group)) and r["n"] == want[r["event_id"], r["group_no"]]


def test_roster_has_the_names_people_see(spark, sf0001):
    roster = PM.roster_by_display_name(spark, sf0001).collect()
    plain = {r["member_id"]: r for r in PM.active_member_roster(spark, sf0001).collect()}
    assert {r["Member ID"] for r in roster} == set(plain)
    for r in roster:
        known = plain[r["Member ID"]]
        assert (r["Email Address"], r["First Name"], r["Company"]) == (known["email_address"], known["first_name"], known["company"])


def test_fields_with_one_name_are_rejected(spark, sf0001):
    catalog = PM.load_field_catalog(spark, sf0001).where("clash").collect()
    with pytest.raises(ValueError, match="share the display name"):
        PM.roster_by_display_name(spark, sf0001, list_id=catalog[0]["list_id"])


def test_members_to_remind(spark):
    # Made-up members, orders and answers.
    fields = {"FNAME": "Ann", "TOPICSSURV": "no"}
    members = [
        ("l", "m1", "A@x.example", "subscribed", fields), ("l", "m2", "b@x.example", "subscribed", {"TOPICSSURV": "yes"}),
        ("l", "m3", "c@x.example", "pending", {}), ("l", "m4", "d@x.example", "subscribed", {}),
        ("k", "m1", "a@x.example", "subscribed", {}), ("l", "m5", None, "subscribed", {}), ("l", "m6", "", "subscribed", {}),
    ]
    line = lambda title, n: ("1", title, n, 1.0)
    mine = [line("SUN, DEC 17TH - Night - Late", 2), line("SUN, DEC 17TH - Night - Early", None), line("Donation", 1)]
    orders = [("tix-l", i, (address, None, None), mine) for i, address in enumerate(["a@X.example", "a@x.example", "d@x.example", None, "", "b@x.example"])]
    row = "line_id: string, product_title: string, quantity: int, price: double"
    person = "email_address: string, first_name: string, last_name: string"
    got = O.owing_by_event(
        spark.createDataFrame(members, "list_id string, member_id string, email_address string, status string, merge_fields map<string,string>"),
        spark.createDataFrame(orders, f"store_id string, order_id long, customer struct<{person}>, lines array<struct<{row}>>"),
        spark.createDataFrame([("D@x.example",), (None,)], "email_address string"),
    ).collect()
    assert [tuple(r) for r in got] == [("l", "m1", "SUN, DEC 17TH", "Night", "a@x.example", "Ann", None, None, 4)]
