"""Text splitting: ticket product titles and multi-select survey answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE_SEP = " - "
TOPIC_SEP = ", "


def title_parts(title: Column | str) -> Column:
    """Split a product title ``LABEL - NAME - TICKET`` into a struct of its three parts.

    LABEL holds no '-' at all, TICKET is the text after the last ' - ' and NAME is
    everything between, so an event name may itself contain ' - '. A title that
    does not fit gives a struct of nulls. Only string functions are used, so the
    cost is linear in the title length whatever its shape.
    """
    t = F.col(title) if isinstance(title, str) else title
    first_dash = F.instr(t, "-")
    label_ok = (first_dash >= 2) & (F.substring(t, first_dash - 1, 3) == F.lit(TITLE_SEP))
    rest = F.substring(t, first_dash + 2, F.length(t))
    fits = label_ok & (F.instr(rest, TITLE_SEP) > 0)
    ticket = F.substring_index(rest, TITLE_SEP, -1)
    name = F.substring(rest, F.lit(1), F.length(rest) - F.length(ticket) - F.lit(len(TITLE_SEP)))
    label = F.substring(t, F.lit(1), first_dash - 2)
    return F.struct(
        F.when(fits, label).alias("date_label"),
        F.when(fits, name).alias("event_name"),
        F.when(fits, ticket).alias("ticket_name"),
    )


def split_topics(answer: Column | str) -> Column:
    """Distinct pieces of a multi-select answer split on ', ', empty pieces dropped, in answer order.

    Pieces are case-sensitive and untrimmed; a null or blank answer gives an empty array.
    """
    a = F.col(answer) if isinstance(answer, str) else answer
    pieces = F.split(F.coalesce(a, F.lit("")), F.lit(TOPIC_SEP), -1)
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
