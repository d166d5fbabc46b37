"""Date parsing and date attributes. None of these depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    get,
    lit,
    month,
    substring,
    try_to_date,
    weekday,
    when,
    year,
)

from starforge.functions.text import fail_if_unparsed

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
ISO_DATE_LENGTH = len("yyyy-MM-dd")

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_day(
    text: Column, date_format: str | None = None, strict: bool = False
) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring trailing text. Return null if it is invalid.

    If `date_format` (a Spark datetime pattern) is set, the entire string must match it instead.
    If `strict`, unparseable non-null input fails the job.
    """
    if strict:
        return fail_if_unparsed(to_day(text, date_format), text, "a day")
    if date_format:
        return try_to_date(text, date_format)
    return when(
        text.rlike(_ISO_DATE_PATTERN),
        substring(text, 1, ISO_DATE_LENGTH).try_cast("date"),
    )


def is_invalid_date(text: Column) -> Column:
    """Check whether the string fails to parse as a date. Null counts as missing, not invalid."""
    return text.isNotNull() & to_day(text).isNull()


def weekday_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def date_parts(date: Column) -> dict[str, Column]:
    """Return the `year`, `month` (1 to 12) and `day` (of the month) columns."""
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def season_year(season: Column) -> Column:
    """Parse a season's start year, returning null unless the string is exactly four digits."""
    return when(season.rlike(r"\A[0-9]{4}\z"), season.try_cast("int"))
