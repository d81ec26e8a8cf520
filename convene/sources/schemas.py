"""Declared schemas of the raw exports.

Every job reads its input with one of these schemas instead of inferring it,
so a column that changes type in an export fails at read time.
"""

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER = _struct(("email_address", S), ("first_name", S), ("last_name", S))
ORDER_LINE = _struct(("line_id", S), ("product_id", S), ("product_title", S), ("quantity", I), ("price", D))

SCHEMAS: dict[str, T.StructType] = {
    # custom member fields per mailing list
    "field_catalog": _struct(
        ("list_id", S), ("merge_id", I), ("tag", S), ("name", S), ("field_type", S), ("display_order", I)
    ),
    # events as typed into the planning sheet
    "event_schedule": _struct(
        ("event_id", L), ("event_date", S), ("event_name", S), ("city", S), ("capacity", I), ("store_id", S)
    ),
    # mailing-list member records (several versions per member)
    "list_members": _struct(
        ("member_id", S), ("list_id", S), ("email_address", S), ("status", S),
        ("merge_fields", T.MapType(S, S, True)), ("last_changed", TS),
    ),
    # ticket-store orders, re-delivered with later updated_at
    "ticket_orders": _struct(
        ("order_id", L), ("store_id", S), ("customer", CUSTOMER), ("lines", T.ArrayType(ORDER_LINE, True)),
        ("currency", S), ("order_total", D), ("processed_at", TS), ("updated_at", TS),
    ),
    # the interest survey sheet, one row per submission
    "survey_responses": _struct(
        ("row_id", L), ("submitted_at", S), ("email_address", S), ("first_name", S), ("last_name", S),
        ("topics_answer", S), ("imported_flag", S),
    ),
    # uploaded guest lists
    "guest_rows": _struct(
        ("guest_row_id", L), ("guest_list", S), ("email_address", S), ("first_name", S), ("last_name", S),
        ("company", S), ("checked_in", B),
    ),
    # people attending an event, with 0/1 topic interest flags
    "attendees": _struct(
        ("attendee_id", L), ("event_id", L), ("member_id", S), ("first_name", S), ("last_name", S), ("company", S),
        ("topic_fraud", I), ("topic_payments", I), ("topic_identity", I), ("topic_policy", I),
        ("topic_machine_learning", I), ("topic_chargebacks", I), ("topic_compliance", I), ("topic_online_risk", I),
    ),
    # requested changes to one member field
    "field_updates": _struct(
        ("update_id", L), ("list_id", S), ("member_id", S), ("tag", S), ("value", S), ("requested_at", TS)
    ),
    # requests to share a document with an address
    "share_requests": _struct(
        ("request_id", L), ("file_id", S), ("email_address", S), ("role", S), ("requested_at", TS)
    ),
    # files as downloaded from the mailing list, the ticket store and the survey
    "delivered_files": _struct(("file_id", L), ("kind", S), ("source", S), ("received_at", TS), ("body", S)),
}
