"""Per-branch feeds of today's and yesterday's payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from loanloom.functions.branches import is_known_branch
from loanloom.functions.dates import to_day
from loanloom.functions.messages import NO_PAYMENTS, feed_heading, format_payment_line
from loanloom.operators.branch_totals import aggregate_by_branch
from loanloom.plans.collections.polls import detect_payments, get_worklists_since
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

PAYMENT_FEEDS = TableSpec(
    "payment_feeds",
    """branch string, line_no bigint, section string, line_type string, note_id string,
    kind string, text string""",
)

# Sort order of line types within a section. Section names already sort in feed order.
_LINE_TYPES = ["heading", "payment", "placeholder", "blank"]


def publish_feeds(
    payments: DataFrame, store: Store, settings: Settings
) -> BranchSheets:
    """Write one feed of numbered lines per branch. ``payments`` must have a ``text`` column."""
    section_dates = {"today": settings.as_of, "yesterday": settings.yesterday}
    is_in_feed = to_day("polled_at").isin(*section_dates.values()) & is_known_branch(
        col("branch"), settings
    )
    section = when(to_day("polled_at") == settings.as_of, "today").otherwise(
        "yesterday"
    )
    payment_lines = materialize(
        payments.filter(is_in_feed).select(
            "branch",
            "polled_at",
            "note_id",
            "kind",
            "text",
            section.alias("section"),
            lit("payment").alias("line_type"),
        )
    )

    section_counts = {name: count_if(col("section") == name) for name in section_dates}
    layout = array(
        *(
            _feed_line(name, "heading", feed_heading(name, day))
            for name, day in section_dates.items()
        ),
        *(
            when(col(name) == 0, _feed_line(name, "placeholder", NO_PAYMENTS))
            for name in section_dates
        ),
        _feed_line("today", "blank", ""),
    )
    layout_lines = aggregate_by_branch(payment_lines, section_counts, settings).select(
        "branch", inline(array_compact(layout))
    )

    lines = payment_lines.unionByName(layout_lines, allowMissingColumns=True)
    lines = lines.withColumn("slot", array_position(lit(_LINE_TYPES), col("line_type")))
    feeds = BranchSheets(store, PAYMENT_FEEDS, settings)
    feeds.publish(lines, ["section", "slot", "polled_at", "note_id"], line="line_no")
    return feeds


def payment_feed(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each branch's two-day payment feed directly from the polls, and return the feeds."""
    worklists = get_worklists_since(
        open_tables(spark, source), settings.yesterday, settings
    )
    payments = detect_payments(worklists)
    text = format_payment_line(concat(lit("Note "), "note_id"))
    return publish_feeds(
        payments.withColumn("text", text), Store(spark, out), settings
    ).read()


def _feed_line(section: str, line_type: str, text: str) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(line_type).alias("line_type"),
        lit(text).alias("text"),
    )
