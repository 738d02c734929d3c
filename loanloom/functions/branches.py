"""Column expressions for resolving an officer's branch and formatting branch labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from loanloom.settings import Settings

# Special labels that appear alongside branch codes in a report's branch column.
OTHER_BRANCH = "Otra Agencia"
GRAND_TOTAL = "TOTAL GENERAL"


def resolve_branch_code(
    stored_code: Column, login: Column, settings: Settings
) -> Column:
    """Return the stored branch code, unless a suffix rule on the (trimmed) login overrides it."""
    overrides = (
        when((stored_code == source_branch) & login.endswith(suffix), target_branch)
        for source_branch, suffix, target_branch in settings.branch_by_login
    )
    return coalesce(*overrides, stored_code)


def is_known_branch(branch: Column, settings: Settings) -> Column:
    """Check whether a code is one of the configured branches."""
    return branch.isin(*settings.branches)


def branch_label(
    branch: Column, settings: Settings, *, show_code: bool = False
) -> Column:
    """Return a known branch's code, otherwise the fallback label, optionally with the code."""
    fallback = (
        concat(lit(f"{OTHER_BRANCH} ("), branch, lit(")"))
        if show_code
        else OTHER_BRANCH
    )
    return when(is_known_branch(branch, settings), branch).otherwise(fallback)


def branch_name(branch: Column, settings: Settings) -> Column:
    """Return a branch's configured display name, falling back to the input value."""
    name_cases = (
        when(branch == code, name) for code, name in settings.branch_names.items()
    )
    return coalesce(*name_cases, branch)


def with_branch_name(
    df: DataFrame, settings: Settings, code_col: str = "branch"
) -> DataFrame:
    """Add a ``branch_name`` column derived from the branch code in ``code_col``."""
    return df.withColumn("branch_name", branch_name(col(code_col), settings))
