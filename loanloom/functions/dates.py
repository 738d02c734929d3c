"""Helpers for dates, yyyyMM periods and local timestamps, independent of the session time zone."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    last_day,
    lit,
    make_date,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_diff,
    when,
)

_EPOCH = datetime(1970, 1, 1)
_PARTITION_TIME_FORMAT = "%Y%m%d-%H%M%S-%f"


def timestamp_ntz_lit(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def format_partition_time(moment: datetime) -> str:
    """Format a timestamp as a partition name that sorts chronologically."""
    return moment.strftime(_PARTITION_TIME_FORMAT)


def parse_partition_time(partition_name: str) -> datetime:
    """Parse a partition name produced by ``format_partition_time``."""
    return datetime.strptime(partition_name, _PARTITION_TIME_FORMAT)


def is_after_bookmark(col_name: str, bookmark: str | None) -> Column:
    """Check whether a timestamp column is after an ISO-format bookmark; true if there is none."""
    return (
        col(col_name) > timestamp_ntz_lit(datetime.fromisoformat(bookmark))
        if bookmark
        else lit(True)
    )


def to_day(col_name: str) -> Column:
    """Cast a timestamp column to a date. Filters on it are pushed down as a timestamp range."""
    return col(col_name).cast("date")


def to_period(day: Column | str) -> Column:
    """Convert a date or timestamp to its yyyyMM period."""
    return (F.year(day) * 100 + F.month(day)).cast("string")


def is_valid_period(text: Column) -> Column:
    """Check whether user-entered text is a valid yyyyMM period."""
    return text.rlike(r"\A\d{4}(0[1-9]|1[0-2])\z")


def period_to_month_index(period: Column) -> Column:
    """Convert a period to a month index, so that consecutive months differ by one."""
    yyyymm = period.cast("int")
    return (yyyymm / 100).cast("int") * 12 + yyyymm % 100


def period_start_date(period: Column) -> Column:
    """Return the first day of a period."""
    yyyymm = period.cast("int")
    return make_date((yyyymm / 100).cast("int"), yyyymm % 100, lit(1))


def next_period(period: Column) -> Column:
    """Return the period of the following calendar month."""
    return to_period(add_months(period_start_date(period), 1))


def snapshot_date(period: Column, as_of: date) -> Column:
    """Return a period's snapshot date: ``as_of`` for the current period, otherwise month end."""
    return when(period == f"{as_of:%Y%m}", lit(as_of)).otherwise(
        last_day(period_start_date(period))
    )


def period_end_date(period: str) -> date:
    """Return the last day of a period."""
    year, month = divmod(int(period), 100)
    return date(year, month, monthrange(year, month)[1])


def parse_date(text: Column) -> Column:
    """Parse a date in d/M/yyyy, d-M-yyyy, yyyy-MM-dd or d/M/yy format; null for anything else."""
    with_full_year = regexp_replace(text, r"\A(\d\d?/\d\d?/)(\d\d)\z", r"$1\20$2")
    day_first_pattern = r"\A(\d\d?)([/-])(\d\d?)\2(?!0000)(\d{4})\z"
    normalized = when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text).when(
        with_full_year.rlike(day_first_pattern),
        regexp_replace(with_full_year, day_first_pattern, "$4-$3-$1"),
    )
    return normalized.try_cast("date")


def ceil_to_interval(moment: Column, seconds: int) -> Column:
    """Round a local timestamp up to a multiple of ``seconds`` since the epoch."""
    micros_to_boundary = pmod(-_epoch_micros(moment), lit(seconds * 1_000_000))
    return timestamp_add("MICROSECOND", micros_to_boundary, moment)


def _epoch_micros(moment: Column) -> Column:
    return timestamp_diff("MICROSECOND", timestamp_ntz_lit(_EPOCH), moment)
