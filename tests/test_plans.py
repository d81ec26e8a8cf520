"""Plan shape of every job: no Cartesian products, no unpartitioned windows, no Python row evaluation."""

import contextlib
import importlib
import io
import pkgutil
import re

import pytest

import convene.plans

# Jobs that run Python inside tasks on purpose: NumPy on one aggregated row per event.
PYTHON_ALLOWED = {"group_map_2d"}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(convene.plans.__path__):
        if info.name.startswith("_") or info.name in ("sql", "streams"):
            continue
        mod = importlib.import_module(f"convene.plans.{info.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                if name != "resolve_guest_list":
                    out.append((name, fn))
    return sorted(out)


def _top_level_lists(text: str) -> list[str]:
    depth, lists, current = 0, [], []
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = []
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                lists.append("".join(current))
                continue
        if depth >= 1:
            current.append(ch)
    return lists


def unpartitioned_windows(plan: str) -> int:
    """Window nodes without a partition list.

    Spark prints the window expressions, then the partition list, then the order
    list, leaving out empty lists; an order list always holds ASC or DESC.
    """
    found = 0
    for section in re.split(r"\n\(\d+\) ", plan):
        if section.startswith("Window") and not section.startswith("WindowGroupLimit"):
            args = [line for line in section.splitlines() if line.startswith("Arguments:")]
            lists = _top_level_lists(args[0]) if args else []
            if len(lists) == 1 or (len(lists) == 2 and re.search(r" (ASC|DESC)\b", lists[1])):
                found += 1
    return found


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_shape(spark, sf0001, name, fn):
    plan = _plan(fn(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert unpartitioned_windows(plan) == 0
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_prunes_nested_columns(spark, sf0001):
    from convene.plans import orders

    plan = _plan(orders.event_orders(spark, sf0001))
    assert "customer:struct<email_address:string>" in plan


def test_list_filter_reaches_the_scan(spark, sf0001):
    from convene.plans import members

    plan = _plan(members.active_member_roster(spark, sf0001))
    assert "PushedFilters: [IsNotNull(list_id), EqualTo(list_id,c41f0a9e27)]" in plan


def test_newest_row_is_limited_before_the_shuffle(spark, sf0001):
    from convene.plans import orders

    plan = _plan(orders.order_title_lists(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_detector_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert unpartitioned_windows(_plan(bad)) == 1 and unpartitioned_windows(_plan(good)) == 0
