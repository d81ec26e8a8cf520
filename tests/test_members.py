"""Member clusters, field updates and current records."""

import datetime

from convene.operators import members as M
from convene.operators.graph import address_clusters
from convene.plans import members as PM

T0 = datetime.datetime(2018, 1, 1)


def _members(spark, rows):
    return spark.createDataFrame(
        [(m, l, e, s, f, T0 + datetime.timedelta(days=d)) for m, l, e, s, f, d in rows],
        "member_id string, list_id string, email_address string, status string, "
        "merge_fields map<string,string>, last_changed timestamp",
    )


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for lst, mid, addrs in rows:
        find((lst, mid))
        for a in addrs:
            if (lst, a) in owner:
                ra, rb = find(owner[(lst, a)]), find((lst, mid))
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[(lst, a)] = (lst, mid)
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for nodes in comps.values():
        cid = min(m for _, m in nodes)
        for lst, m in nodes:
            out[(lst, m)] = (cid, len(nodes))
    return out


def test_clusters_follow_chains(spark):
    # made-up member records for the test
    rows = [
        ("a", "L", "x@t", "subscribed", {"EMAIL2": "y@t"}, 0),
        ("b", "L", "Y@t", "cleaned", {"EMAIL2": ""}, 0),
        ("c", "L", "z@t", "subscribed", {"EMAIL2": "y@T"}, 0),
        ("d", "L", "w@t", "subscribed", {}, 0),
        ("e", "M", "x@t", "subscribed", {}, 0),
        ("f", "L", "q@t", "subscribed", {"EMAIL2": "w@t"}, 0),
    ]
    got = {(r.list_id, r.member_id): (r.cluster_id, r.cluster_size) for r in address_clusters(_members(spark, rows)).collect()}
    assert got == {
        ("L", "a"): ("a", 3), ("L", "b"): ("a", 3), ("L", "c"): ("a", 3),
        ("L", "d"): ("d", 2), ("L", "f"): ("d", 2), ("M", "e"): ("e", 1),
    }


def test_clusters_match_union_find_on_tables(spark, sf001):
    current = M.current_members(spark.read.parquet(f"{sf001}/list_members.parquet")).collect()
    rows = []
    for r in current:
        addrs = {a.lower() for a in (r.email_address, (r.merge_fields or {}).get("EMAIL2")) if a}
        rows.append((r.list_id, r.member_id, addrs))
    want = _union_find(rows)
    got = {(r.list_id, r.member_id): (r.cluster_id, r.cluster_size) for r in PM.member_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_set_field_keeps_position_and_other_entries(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([({"A": "1", "TOPICSSURV": "no", "B": "2"},), ({"A": "1"},)], "m map<string,string>")
    rows = df.select("m", M.set_field(df["m"], "TOPICSSURV", F.lit("yes")).alias("n")).collect()
    before, after = rows[0].m, rows[0].n
    assert list(after) == list(before) and after["TOPICSSURV"] == "yes" and after["A"] == "1" and after["B"] == "2"
    assert list(rows[1].n.items()) == [("A", "1"), ("TOPICSSURV", "yes")]


def test_field_update_leaves_input_and_writes_rejects(spark, sf001, scratch):
    before = spark.read.parquet(f"{sf001}/list_members.parquet").count()
    out = PM.member_field_update(spark, sf001, out=f"{scratch}/run")
    assert out.count() == M.current_members(spark.read.parquet(f"{sf001}/list_members.parquet")).count()
    rejects = spark.read.parquet(f"{scratch}/run/rejects")
    assert rejects.count() == PM.field_update_rejects(spark, sf001).count() > 0
    assert spark.read.parquet(f"{sf001}/list_members.parquet").count() == before


def test_current_record_ignores_delivery_order(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/list_members.parquet")
    a = sorted(tuple(str(x) for x in r) for r in M.current_members(raw).collect())
    b = sorted(tuple(str(x) for x in r) for r in M.current_members(raw.unionByName(raw).repartition(7)).collect())
    assert a == b
