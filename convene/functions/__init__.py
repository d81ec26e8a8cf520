"""Column expressions shared by the operators; all are built-in Spark functions."""

from convene.functions.dates import date_label, parse_event_date, parse_sheet_time
from convene.functions.keys import match_key
from convene.functions.text import split_topics, title_parts

__all__ = ["date_label", "parse_event_date", "parse_sheet_time", "match_key", "split_topics", "title_parts"]
