"""Detection of late-arriving rows, timestamped at or before a job's high-water mark.

A job records its processed row count per day in a ledger. If the source later has more rows for
that range, a late or previously partial batch has arrived and the job recomputes its result.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from loanloom.functions.dates import to_day, is_after_bookmark


class Arrivals(NamedTuple):
    """The result of comparing source rows with the ledger of previously processed rows."""

    # State to persist after processing: the high-water mark and the row count per day.
    ledger: dict
    # The earliest day with more rows up to the previous high-water mark than were processed.
    late_from: date | None


def detect_arrivals(df: DataFrame, time_column: str, ledger: dict | None) -> Arrivals:
    """Compare source rows with the ledger to detect late data and build the updated ledger.

    ``df`` may be the full source or only the rows after the high-water mark. Late rows can only be
    reprocessed if the source still contains all previously processed rows.
    """
    watermark, processed_counts = (
        (ledger["through"], ledger["rows"]) if ledger else (None, {})
    )
    is_new = is_after_bookmark(time_column, watermark)
    by_day = df.groupBy(to_day(time_column).cast("string").alias("day"))
    daily_stats = by_day.agg(
        count_if(~is_new).alias("old"),
        count_if(is_new).alias("new"),
        F.max(time_column).alias("last"),
    ).collect()

    old_counts = {row.day: row.old for row in daily_stats}
    late_days = [
        day for day, count in old_counts.items() if count > processed_counts.get(day, 0)
    ]
    timestamps = filter(
        None, [watermark, *(row.last.isoformat() for row in daily_stats)]
    )
    updated_counts = {
        row.day: max(row.old, processed_counts.get(row.day, 0)) + row.new
        for row in daily_stats
    }
    if late_days and (
        incomplete_days := sorted(
            day
            for day in processed_counts
            if old_counts.get(day, 0) < processed_counts[day]
        )
    ):
        raise LookupError(
            f"rows of {min(late_days)} came late, but those of {incomplete_days[0]} are gone"
        )
    return Arrivals(
        {
            "through": max(timestamps, default=None),
            "rows": processed_counts | updated_counts,
        },
        date.fromisoformat(min(late_days)) if late_days else None,
    )
