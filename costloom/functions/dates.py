"""Strict date parsing. Spark's built-in cast would accept '2026' or a date with trailing text."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    regexp_extract,
    sequence,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null unless the entire string is a valid date."""
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_billing_date(text: Column) -> Column:
    """Parse a date in any vendor format (yyyy-MM-dd, MM/dd/yyyy or dd-MMM-yyyy), returning null otherwise."""
    return coalesce(
        parse_iso_date(text),
        when(
            text.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}\z"),
            try_to_date(text, "MM/dd/yyyy"),
        ),
        when(
            text.rlike(rf"\A[0-9]{{2}}-[A-Za-z]{{3}}-{_YEAR_PATTERN}\z"),
            try_to_date(text, "dd-MMM-yyyy"),
        ),
    )


def folder_date(filename: Column | str = "filename") -> Column:
    """Extract the partition date from a path under ``exports/dt=YYYY-MM-DD/``, returning null for other paths."""
    return parse_iso_date(regexp_extract(filename, r"\Aexports/dt=([^/]*)/", 1))


def load_day() -> Column:
    """Return the row's ingestion date."""
    return col("ingest_ts").cast("date")


def loaded_after(cutoff_date: date) -> Column:
    """Check whether a row was loaded after ``cutoff_date``. A plain comparison allows Parquet predicate pushdown."""
    return col("ingest_ts") > lit(f"{cutoff_date.isoformat()} 23:59:59.999999").cast(
        "timestamp_ntz"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def to_epoch_day(date_col: Column | str = "usage_date") -> Column:
    """Convert a date to days since 1970-01-01, for window frames measured in calendar days."""
    return unix_date(date_col)


def trailing_dates(end_date: Column, num_days: int) -> Column:
    """Return an ascending array of ``num_days`` consecutive dates ending on ``end_date``."""
    if num_days < 1:
        raise ValueError(f"a calendar needs at least one day, not {num_days}")
    return sequence(date_sub(end_date, num_days - 1), end_date)


def is_in_dates(date_col: Column, dates: set[date | None]) -> Column:
    """Check whether the date is in ``dates``, where None matches null dates."""
    # Python dates are passed to the JVM using the legacy calendar, which fails on placeholders like 0001-01-01.
    is_listed = date_col.isin(
        [expr(f"DATE '{day.isoformat()}'") for day in sorted(dates - {None})]
    )
    return (
        date_col.isNull() | is_listed
        if None in dates
        else date_col.isNotNull() & is_listed
    )
