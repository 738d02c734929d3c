"""Build the officers table by denormalizing the core system's five staff tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from loanloom.sources.schemas import SOURCE_SCHEMAS, conform_to_schema


def assemble_officers(
    codes_df: DataFrame,
    logins_df: DataFrame,
    groups_df: DataFrame,
    staff_df: DataFrame,
    titles_df: DataFrame,
) -> DataFrame:
    """Return one row per officer code with its login's group, name and job title.

    * ``codes_df``: officer_id, user_id, raw_branch, flag
    * ``logins_df``: user_id, group_id, person_id
    * ``groups_df``: group_id, group_name
    * ``staff_df``: person_id, name, title_id
    * ``titles_df``: title_id, title

    The first column of each table is its unique key. Reports require different subsets of these
    lookups, so left joins fill unmatched columns with nulls instead of dropping the officer.
    """
    trimmed_user_id = trim("user_id")
    joined_df = (
        codes_df.withColumn("user_id", trimmed_user_id)
        .join(logins_df.withColumn("user_id", trimmed_user_id), "user_id", "left")
        .join(groups_df, "group_id", "left")
        .join(staff_df, "person_id", "left")
        .join(titles_df, "title_id", "left")
    )
    return conform_to_schema(joined_df, SOURCE_SCHEMAS["officers"])
