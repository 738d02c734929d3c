"""Source table schemas. Codes are stored as strings to preserve leading zeros."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

SOURCE_SCHEMAS = {
    "products": "product_code string, name string",
    "officers": """
        officer_id string, user_id string, raw_branch string, flag string, group_name string,
        name string, title string""",
    "members": """
        account_id string, company string, surname1 string, surname2 string, given string,
        mobile1 string, mobile2 string, phone1 string, phone2 string, joined date,
        activity string""",
    "loans": """
        note_id string, account_id string, granted_at timestamp_ntz, posted_at timestamp_ntz,
        amount decimal(18,2), balance decimal(18,2), product_code string, instalment decimal(18,2),
        term int, rate double, frequency string, kind string, n_rescheduled int,
        refinanced string""",
    "loan_months": """
        note_id string, account_id string, granted_at timestamp_ntz, period string,
        officer_id string, product_code string, balance decimal(18,2), overdue int, dpd int""",
    "arrears_polls": """
        note_id string, polled_at timestamp_ntz, account_id string, officer_id string,
        balance decimal(18,2), overdue int, dpd int""",
    "applications": """
        application_id string, note_id string, status string, income decimal(18,2),
        surplus decimal(18,2)""",
    "deposits": """
        contract_id string, account_id string, branch_id string, balance decimal(18,2),
        rate double, term_days int, opened date, renewed date, type string, subtype string,
        status int""",
    "deposit_schedule": "contract_id string, due date, interest decimal(18,2)",
    "officer_facts": """
        user_id string, period string, fact string, loaded_on date, operations bigint,
        disbursed decimal(18,2), repaid decimal(18,2), arrears_150 decimal(18,2)""",
    "officer_months": "user_id string, period string, name string, branch_id string, title string",
    "sheet_rows": """
        book string, tab string, read_at timestamp_ntz, row_no bigint, cells array<string>""",
    "workbook_files": "file_id bigint, folder string, name string, content string",
}


@cache
def column_types(schema: str) -> Mapping[str, str]:
    """Map each column name to its SQL type, in schema order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def conform_to_schema(
    df: DataFrame, schema: str, *, keep_others: bool = False
) -> DataFrame:
    """Select and cast columns to match the schema. A missing column raises an error."""
    types = column_types(schema)
    extra_columns = (
        [f"`{name}`" for name in df.columns if name not in types] if keep_others else []
    )
    casts = (
        f"CAST(`{name}` AS {sql_type}) AS `{name}`" for name, sql_type in types.items()
    )
    return df.selectExpr(*casts, *extra_columns)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python tasks of ``createDataFrame``."""
    literals = array(*(struct(*map(lit, row)) for row in rows))
    df = spark.range(0, 1, numPartitions=1).select(inline(literals))
    return conform_to_schema(df.toDF(*column_types(schema)), schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS `{name}`"
        for name, sql_type in column_types(schema).items()
    )
    return spark.range(1).selectExpr(*null_columns).limit(0)
