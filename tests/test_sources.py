"""Export readers: round trips keep nulls apart from blanks, nested values and line order."""

import pytest
from pyspark.sql import functions as F

from convene.operators import groups as G
from convene.operators import members as M
from convene.operators import survey as S
from convene.sources.exports import read_json_export, read_sheet_csv, write_json_export, write_sheet_csv
from convene.sources.tables import read_table
from tests.oracle import assert_same_rows, spark_rows


def test_survey_sheet_csv_round_trip(spark, sf001, scratch):
    src = read_table(spark, sf001, "survey_responses")
    # made-up rows for the test: a blank, a null, a comma, a quote and a line break inside cells
    odd = spark.createDataFrame(
        [(900001, "1/2/2018 3:04:05", "", None, 'Quote "q"', "AML, KYC\nFraud", "")],
        src.schema,
    )
    data = src.unionByName(odd)
    write_sheet_csv(data, f"{scratch}/sheet")
    back = read_sheet_csv(spark, f"{scratch}/sheet", "survey_responses")
    assert_same_rows(spark_rows(back), spark_rows(data))


def test_member_json_round_trip_with_envelope(spark, sf001, scratch):
    members = read_table(spark, sf001, "list_members")
    write_json_export(members, f"{scratch}/flat")
    assert_same_rows(spark_rows(read_json_export(spark, f"{scratch}/flat", "list_members")), spark_rows(members))
    pages = members.groupBy((F.pmod(F.xxhash64("member_id"), F.lit(7))).alias("page")).agg(
        F.collect_list(F.struct(*members.columns)).alias("members")
    ).select("members")
    write_json_export(pages, f"{scratch}/pages")
    back = read_json_export(spark, f"{scratch}/pages", "list_members", envelope="members")
    assert_same_rows(spark_rows(back), spark_rows(members))


def test_order_json_keeps_line_order(spark, sf001, scratch):
    orders = read_table(spark, sf001, "ticket_orders")
    write_json_export(orders, f"{scratch}/orders")
    back = read_json_export(spark, f"{scratch}/orders", "ticket_orders")
    assert_same_rows(spark_rows(back), spark_rows(orders))


def test_numbers_in_field_maps_arrive_as_text(spark, scratch):
    path = f"{scratch}/m.json"
    with open(path, "w") as fh:
        fh.write('{"member_id": "a", "list_id": "L", "merge_fields": {"PHONE": 5551234, "FNAME": "Ann"}}\n')
    row = read_json_export(spark, path, "list_members").first()
    assert row.merge_fields == {"PHONE": "5551234", "FNAME": "Ann"}


def test_display_name_flattening_rejects_clashes(spark, sf001):
    catalog = read_table(spark, sf001, "field_catalog")
    members = M.current_members(read_table(spark, sf001, "list_members"))
    lists = [r.list_id for r in M.field_lookup(catalog).groupBy("list_id").agg(
        F.max(F.col("clash").cast("int")).alias("c")).collect() if r.c == 0]
    if lists:
        flat = M.flatten_by_display_name(members.where(F.col("list_id") == lists[0]), catalog, lists[0])
        assert "merge_fields" not in flat.columns
    clashing = [r.list_id for r in M.field_lookup(catalog).where("clash").select("list_id").distinct().collect()]
    for list_id in clashing:
        with pytest.raises(ValueError):
            M.flatten_by_display_name(members, catalog, list_id)


def test_conform_names(spark):
    df = spark.createDataFrame([("m", "a@b")], "member_id string, email_address string")
    assert M.conform_names(df).columns == ["Member ID", "Email Address"]


def test_wide_topics_match_long_form(spark, sf001):
    typed = S.typed_responses(read_table(spark, sf001, "survey_responses"))
    vocab = S.topic_vocabulary(typed)
    lowered = [v.lower() for v in vocab]
    if len(set(lowered)) != len(lowered):
        with pytest.raises(ValueError):
            S.encode_topics_wide(typed)
        vocab = [v for v in vocab if lowered.count(v.lower()) == 1]
    wide = S.encode_topics_wide(typed, vocabulary=vocab)
    ones = sum(r[0] for r in wide.select(sum(F.col(f"`Topic: {v}`") for v in vocab)).collect())
    long = S.topic_matrix(typed).where(F.col("topic").isin(*vocab)).count()
    assert ones == long


def test_wide_company_columns(spark, sf001):
    ind = G.company_indicators(read_table(spark, sf001, "attendees"))
    n = ind.agg(F.max("n_companies")).first()[0]
    wide = G.encode_company_wide(ind, n)
    sums = wide.select(sum(F.col(f"company_{i}") for i in range(n)).alias("s")).groupBy("s").count().collect()
    assert {r.s for r in sums} <= {0, 1}
    with pytest.raises(ValueError):
        G.encode_company_wide(ind, n - 1)


def test_flagship_without_case_folding_finds_fewer(spark, sf001):
    from convene.plans.orders import ticket_holders_without_survey

    folded = ticket_holders_without_survey(spark, sf001).count()
    exact = ticket_holders_without_survey(spark, sf001, fold_case=False).count()
    assert exact <= folded


def test_flagship_rejects_bad_dates(spark, sf001):
    from convene.plans.orders import ticket_holders_without_survey

    for bad in ("12/17/2017", "2018-02-30", "2017-13-01"):
        with pytest.raises(ValueError):
            ticket_holders_without_survey(spark, sf001, event_date=bad)
