"""Member contact details and analysis of shared phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, size

from loanloom.functions.members import (
    PHONE_COLUMNS,
    borrower_name,
    phone_list,
    format_phone_list,
)
from loanloom.functions.money import sum_money
from loanloom.functions.text import short_name
from loanloom.operators.components import connected_components
from loanloom.operators.joins import join_summary
from loanloom.plans.loanbook import has_balance
from loanloom.session import materialize
from loanloom.sources.tables import Source, open_tables

# A phone number is non-personal if at least 1 in this many members share it, with a minimum of 3.
_MEMBERS_PER_HOLDER = 1000
_MIN_HOLDERS = 3


def member_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's display names and the four raw phone columns merged into one list."""
    members_df = open_tables(spark, source)["members"]
    cleaned_df = members_df.withColumns(
        {"borrower_name": borrower_name(), "phone_list": phone_list()}
    )
    return cleaned_df.select(
        "account_id",
        "borrower_name",
        short_name(col("borrower_name")).alias("short_name"),
        format_phone_list(col("phone_list")).alias("phones"),
        size("phone_list").alias("phone_count"),
    )


def frequent_phones_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find placeholder and switchboard numbers, which too many members share to be useful.

    Nearly all phone numbers are unique, so counting them all would shuffle the whole table. A
    heavy-hitters sketch first selects candidates with no false negatives, and only those are
    counted. The counts are therefore exact.
    """
    members_df = open_tables(spark, source)["members"]
    min_holders = max(members_df.count() // _MEMBERS_PER_HOLDER, _MIN_HOLDERS)
    phones_df = _explode_member_phones(members_df)
    sketch_size = _MEMBERS_PER_HOLDER * (len(PHONE_COLUMNS) + 1)
    sketch_df = phones_df.freqItems(["phone"], support=1 / sketch_size)
    # The sketch keeps at most ``sketch_size`` phone numbers, which bounds the broadcast size.
    candidates_df = broadcast(
        sketch_df.select(explode("phone_freqItems").alias("phone"))
    )
    return (
        phones_df.join(candidates_df, "phone", "left_semi")
        .groupBy("phone")
        .agg(count("*").alias("holders"))
        .filter(col("holders") >= min_holders)
    )


def shared_phone_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group members into connected components by shared phone number and sum each group's debt."""
    tables = open_tables(spark, source)
    phones_df = _explode_member_phones(tables["members"]).filter(
        ~col("phone").rlike(r"\A0+\z")
    )
    # Link each holder only to the phone's lowest account ID: n edges for n holders instead of n^2.
    shared_phones_df = (
        phones_df.groupBy("phone")
        .agg(F.min("account_id").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = join_summary(
        phones_df.withColumnRenamed("account_id", "a"), shared_phones_df, "phone"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "account_id"
    )

    debts_df = (
        tables["loans"].filter(has_balance()).groupBy("account_id").sum("balance")
    )
    member_components_df = materialize(
        tables["members"]
        .join(components_df, "account_id", "left")
        .join(debts_df, "account_id", "left")
        .select(
            "account_id",
            coalesce("component", "account_id").alias("component"),
            col("sum(balance)").alias("debt"),
        )
    )
    groups_df = member_components_df.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_size"),
        sum_money("debt").alias("group_balance"),
    )
    return join_summary(member_components_df, groups_df, "component").drop(
        "component", "debt"
    )


def _explode_member_phones(members_df: DataFrame) -> DataFrame:
    return members_df.select("account_id", explode(phone_list()).alias("phone"))
