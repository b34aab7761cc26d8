"""Day-first date text to dates, without ever failing a job on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "d/M/yyyy"

# A day-first date: one- or two-digit day and month, four-digit year.
_DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(text: Column | str, fmt: str = DAY_FIRST) -> Column:
    """Parse date text; NULL when the text is not a real date in ``fmt``.

    For the default day-first format the text must also have the exact shape
    d/M/yyyy (untrimmed), since the pattern parser alone would accept extra
    leading zeros such as ``001/02/2020``.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(col, fmt)
    if fmt == DAY_FIRST:
        return F.when(col.rlike(_DAY_FIRST_SHAPE), parsed)
    return parsed


def date_problem(text: Column | str, fmt: str = DAY_FIRST) -> Column:
    """``missing_date``, ``bad_date`` or NULL for a date text column."""
    col = F.col(text) if isinstance(text, str) else text
    return (F.when(col.isNull() | (col == ""), F.lit("missing_date"))
            .when(parse_day_first(col, fmt).isNull(), F.lit("bad_date")))
