"""Birth dates stored as day-first text, and ages derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stored format: two-digit day, two-digit month, four-digit year.
DAY_FIRST_FORMAT = "dd/MM/yyyy"
_DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DAYS_PER_YEAR = 365


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_birth_date(c: Column | str) -> Column:
    """Read ``dd/MM/yyyy`` text strictly as a date; anything else is NULL.

    The shape check rejects unpadded (``1/2/1990``), ISO and padded text, and
    ``try_to_date`` rejects impossible calendar days (``31/02/1990``,
    ``00/00/0000``) without failing the query.
    """
    c = _col(c)
    return F.when(c.rlike(_DAY_FIRST_SHAPE), F.try_to_date(c, DAY_FIRST_FORMAT))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reference day for ages; today's date in the session time zone by default."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def age_days(birth_date: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Whole days from the birth date to ``as_of``; negative for later dates."""
    return F.datediff(as_of_date(as_of), _col(birth_date))


def age_years(birth_date: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Fractional age: days since birth over 365, not floored."""
    return age_days(birth_date, as_of) / F.lit(float(DAYS_PER_YEAR))
