"""Staff-facing messages and labels. All display text is defined in this module."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    format_string,
    get,
    lit,
    pmod,
    substring_index,
    translate,
    unix_date,
    when,
)

from loanloom.functions.money import CURRENCY_SIGN

NO_PAYMENTS = "No payments."


def delta_label(count: Column, amount: Column) -> Column:
    """Format a board delta like '+2 -> 1500,00'; '' unless the count or decimal amount increased."""
    amount_text = translate(amount.cast("string"), ".", ",")
    label = concat(lit("+"), count.cast("string"), lit(" -> "), amount_text)
    return when((count > 0) | (amount > 0), label).otherwise("")


def risk_label(probability: Column) -> Column:
    """Format an alert label, such as 'High risk (80.22%)'."""
    return concat(lit("High risk ("), probability.cast("string"), lit("%)"))


def tag_warned_member(member_name: Column, was_warned: Column) -> Column:
    """Append '[early warning]' to the member's name if the model flagged the loan."""
    return when(
        was_warned, concat_ws(" ", member_name, lit("[early warning]"))
    ).otherwise(member_name)


def feed_heading(section: str, day: date) -> str:
    """Format the heading for a day's payments in the feed."""
    return f"Payments {section} ({day:%d/%m})"


def format_payment_line(payer: Column, promise: Column | None = None) -> Column:
    """Format a one-line payment summary from the ``kind``, ``paid`` and ``remaining`` columns."""
    partial_payment_text = format_string(
        f"paid {CURRENCY_SIGN} %s and still owes {CURRENCY_SIGN} %s",
        format_number("paid", 2),
        format_number("remaining", 2),
    )
    parts = [
        when(payer != "", payer).otherwise("A borrower"),
        when(col("kind") == "full", "cleared the arrears").otherwise(
            partial_payment_text
        ),
    ]
    if promise is not None:
        promise_text = format_string("(promise: %s)", promise)
        parts.append(when(promise != "", promise_text).otherwise("(no promise)"))
    return concat_ws(" ", *parts)


def rank_comment(officer: Column, day: Column) -> Column:
    """Build a leaderboard comment from the ``trend``, ``movement`` and ``rank`` columns.

    An officer who retains first place gets one of three comments, selected by date so that reruns
    are deterministic.
    """
    surnames = coalesce(substring_index(officer, ",", 1), lit("The leader"))
    leader_comments = array(
        format_string("%s keeps first place.", surnames),
        lit("Another day at the top."),
        lit("Still the one to beat."),
    )
    trend = col("trend")
    places_moved = F.abs("movement")
    return (
        when(trend == "new", "Not on yesterday's leaderboard.")
        .when(trend == "held_first", get(leader_comments, pmod(unix_date(day), lit(3))))
        .when(trend == "reached_first", "Takes over first place.")
        .when(
            trend == "surged",
            format_string("Jumps %d places in one day.", places_moved),
        )
        .when(trend == "up", format_string("Up %d since yesterday.", places_moved))
        .when(trend == "down", format_string("Down %d since yesterday.", places_moved))
        .otherwise(format_string("Stays in place %d.", col("rank")))
    )
