"""Jobs give the same result when pointed at written current tables instead of the raw exports."""

import os

from convene.plans import members as PM
from convene.plans import orders as PO
from tests.oracle import assert_same_rows, spark_rows


def test_jobs_read_current_tables_unchanged(spark, sf001, scratch):
    folder = os.path.join(scratch, "current")
    os.makedirs(folder)
    PM.load_member_export(spark, sf001, out=os.path.join(scratch, "members"))
    os.symlink(os.path.join(scratch, "members", "current"), os.path.join(folder, "list_members.parquet"))
    PO.load_order_export(spark, sf001, out=os.path.join(folder, "ticket_orders.parquet"))
    for name in ("field_catalog", "survey_responses"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for job in (PO.ticket_holders_without_survey, PO.member_event_history, PO.event_ticket_type_counts):
        assert_same_rows(spark_rows(job(spark, folder)), spark_rows(job(spark, sf001)))
