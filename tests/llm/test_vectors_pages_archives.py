import random

import pytest

from convene.llm import search
from convene.llm.fixity import damaged_records
from convene.llm.search import nearest_by_product, whole_vectors
from convene.llm.urls import judge_urls


@pytest.mark.parametrize("scale", [1, 300])
@pytest.mark.parametrize("block", [search.VECTOR_BLOCK, 50])
def test_nearest_vectors(spark, monkeypatch, scale, block):
    monkeypatch.setattr(search, "VECTOR_BLOCK", block)
    pick = random.Random(scale)
    rows = [(i, [pick.gauss(0, scale) for _ in range(12)]) for i in range(600)]
    rows += [(700 + i, rows[i][1]) for i in range(20)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, []), (905, [0.5])]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    ints = {r["id"]: r["ints"] for r in vectors.collect()}
    assert set(ints) == {i for i, _ in rows} | {904, 905}
    found = nearest_by_product(vectors, vectors.where("id % 50 = 0")).collect()
    got = {(r["query_id"], r["rank"]): (r["score"], r["vec_id"]) for r in found}
    for query in [i for i in ints if i % 50 == 0]:
        scores = [(-sum(a * b for a, b in zip(ints[query], v, strict=False)), i) for i, v in ints.items() if i != query]
        assert [got[query, k + 1] for k in range(5)] == [(-s, i) for s, i in sorted(scores)[:5]]


def test_few_vectors(spark):
    one = spark.createDataFrame([(50, [1]), (51, [2])], "id long, ints array<long>")
    assert [tuple(r) for r in nearest_by_product(one, one.where("id = 50")).collect()] == [(50, 1, 51, 2)]
    assert nearest_by_product(one.where("id = 50"), one).where("query_id = 50").count() == 0
    assert nearest_by_product(one.where("id < 0"), one).count() == 0


def test_url_verdicts(spark):
    pages = [
        (1, "http://a.org/fr/1?x", '<a href="http://b.org/x">'),
        (2, "http://B.org/x", "<a href=//c.org/>"),
        (3, "http://c.org/", '<a href="http://bad.net/"> <a href="/own">'),
        (4, "no scheme", None),
        (5, None, None),
        (6, "HTTP://Z.com#x", '<img src="https://bad.net/1"><a HREF=\'http://bad.net/2\'>'),
        (7, "http://example.net/en/a", ""),
        (8, "http://my.example.net/de/a", ""),
        (9, "http://notexample.com/de/", ""),
        (10, "http://www.example.com/de/x#y", ""),
    ]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == {
        1: ("a.org", "/fr/1", "org/fr/", "allow"),
        2: ("b.org", "/x", None, "allow"),
        3: ("c.org", "/", None, "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("z.com", "", None, "block"),
        7: ("example.net", "/en/a", "example.net/en/", "allow"),
        8: ("my.example.net", "/de/a", "net/", "block"),
        9: ("notexample.com", "/de/", None, "allow"),
        10: ("www.example.com", "/de/x", "example.com/de/", "block"),
    }


def test_links_to_neutral_hosts_do_not_clear_a_host(spark):
    pages = [
        (1, "http://bad.net/", '<a href="http://plain.com/">'),
        (2, "http://x.com/", '<a href="http://bad.net/">'),
        (3, "http://plain.com/", '<a href="http://good.org/fr/">'),
        (4, "http://good.org/fr/", '<a href="http://y.com/">'),
        (5, "http://y.com/", '<a href="http://bad.net/1"> <a href="http://bad.net/2"> <a href="http://plain.com/">'),
    ]
    got = {r["host"]: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {host: r["verdict"] for host, r in got.items()} == {
        "bad.net": "block",
        "x.com": "block",
        "plain.com": "allow",
        "good.org": "allow",
        "y.com": "allow",
    }
    assert got["bad.net"]["distrust"] == 1 and got["good.org"]["trust"] >= 1 and got["y.com"]["distrust"] > 0.5


def test_trusted_links_do_not_clear_a_host_that_links_to_blocked_ones(spark):
    pages = [(1, "http://x.com/", '<a href="http://bad.net/">'), (2, "http://bad.net/", "")]
    pages += [(3 + i, f"http://good{i}.org/fr/", '<a href="http://x.com/">') for i in range(3)]
    got = {r["host"]: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got["x.com"]["verdict"] == "block" and 0.8 < got["x.com"]["trust"] <= 1
    assert got["good0.org"]["verdict"] == "allow"


def test_damage_is_located(spark):
    # Made-up records; those of replica b at 70000 and c at 0 are deliberately damaged.
    rows = [(r, f"f{f}", o, bytearray(f"{f} {o}".encode())) for r in "abc" for f in range(3) for o in range(0, 200_000, 10_000)]
    rows = [(r, f, o, bytearray(b"?") if (r, f, o) == ("b", "f1", 70_000) else d) for r, f, o, d in rows]
    rows = [x for x in rows if x[:3] != ("c", "f2", 0)]
    rows += [("a", "f0", None, None), ("b", None, 5, None), ("c", None, 5, None), ("b", "f0", 0, rows[0][3])]
    records = spark.createDataFrame(rows, "replica string, archive string, offset long, record binary")
    got = {(r["archive"], r["offset"]): (r["missing_from"], r["odd_ones"]) for r in damaged_records(records).collect()}
    assert got == {
        ("f1", 70_000): ([], ["b"]),
        ("f2", 0): (["c"], []),
        ("f0", -1): (["b", "c"], None),
        ("", 5): (["a"], []),
        ("f0", 0): ([], []),
    }
    assert damaged_records(records.where("replica = 'a'")).count() == 0
    assert damaged_records(records.where("replica = 'x'")).count() == 0
