"""Reading the month/day/year date field.

The lenient reading takes one- or two-digit month and day and a four-digit
year at the start of the text, ignores what follows, and rolls impossible days
over: the date is January 1 of the year plus (month - 1) months plus (day - 1)
days, so '2/30/2014' is 2014-03-02 and '13/1/2014' is 2015-01-01.  The strict
reading accepts only the whole text in that form naming a real calendar date.
"""

from pyspark.sql import Column, functions as F

_LENIENT = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)"
_STRICT = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# The years that Spark and other engines share; a reading that rolls past them is NULL.
_FIRST_YEAR, _LAST_YEAR = 1, 9999


def _rolled_date(text: Column, pattern: str) -> Column:
    month = F.regexp_extract(text, pattern, 1).try_cast("int")
    day = F.regexp_extract(text, pattern, 2).try_cast("int")
    year = F.regexp_extract(text, pattern, 3).try_cast("int")
    rolled = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)
    return F.when(text.rlike(pattern) & F.year(rolled).between(_FIRST_YEAR, _LAST_YEAR), rolled)


def parse_date(text: Column) -> Column:
    """Lenient M/D/YYYY reading with roll-over; NULL when the text does not start that way."""
    return _rolled_date(text, _LENIENT)


def parse_date_strict(text: Column) -> Column:
    """Exact M/D/YYYY text naming a real calendar date, else NULL."""
    month = F.regexp_extract(text, _STRICT, 1).try_cast("int")
    day = F.regexp_extract(text, _STRICT, 2).try_cast("int")
    rolled = _rolled_date(text, _STRICT)
    return F.when((F.month(rolled) == month) & (F.dayofmonth(rolled) == day), rolled)


def format_date(date: Column) -> Column:
    """Zero-padded MM/dd/yyyy text."""
    return F.date_format(date, "MM/dd/yyyy")


def date_parts(date: Column) -> dict[str, Column]:
    """Calendar year, month (January is 1), day of month, and the date rebuilt from them."""
    year, month, day = F.year(date), F.month(date), F.dayofmonth(date)
    return {"year": year, "month": month, "day": day, "rebuilt": F.make_date(year, month, day)}
