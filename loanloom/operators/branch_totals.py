"""Per-branch aggregates that include every known branch, even those with no rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
)

from loanloom.functions.branches import GRAND_TOTAL, is_known_branch
from loanloom.functions.money import null_to_zero
from loanloom.settings import Settings


def aggregate_by_branch(
    df: DataFrame,
    measures: Mapping[str, Column],
    settings: Settings,
    *,
    by: Sequence[str] = (),
    grand_total: bool = False,
) -> DataFrame:
    """Aggregate by ``branch``, zero-filling branches with no rows and adding a ``position``.

    Each ``by`` group in the data gets a full set of branches; without ``by`` there is always
    one set. Rows with unknown branches are excluded, including from the grand total.
    """
    known_df = df.filter(is_known_branch(col("branch"), settings))
    grouping_sets = [[*by, "branch"], list(by)] if grand_total else [[*by, "branch"]]
    branch_labels = (
        [*settings.branches, GRAND_TOTAL] if grand_total else list(settings.branches)
    )

    measures_struct = struct(
        *(measure.alias(name) for name, measure in measures.items())
    )
    totals_df = known_df.groupingSets(grouping_sets, *by, "branch").agg(
        measures_struct.alias("figures")
    )
    # The collected map is bounded: at most one entry per known branch, plus the grand total.
    entry = struct(coalesce("branch", lit(GRAND_TOTAL)), "figures")
    branch_maps_df = totals_df.groupBy(*by).agg(
        map_from_entries(collect_list(entry)).alias("figures")
    )

    branch_measures = try_element_at("figures", col("branch"))
    return branch_maps_df.select(
        "*", posexplode(lit(branch_labels)).alias("index", "branch")
    ).select(
        *by,
        (col("index") + 1).alias("position"),
        "branch",
        *(null_to_zero(branch_measures[name]).alias(name) for name in measures),
    )
