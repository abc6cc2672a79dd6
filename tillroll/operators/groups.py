"""Attach group-level aggregates to every row, for groups of any size."""

from pyspark.sql import Column, DataFrame, Window

from tillroll.operators.joins import Lookup
from tillroll.workspace import checkpoint

WINDOW_SETTING = "spark.tillroll.windowRows"
DEFAULT_WINDOW_ROWS = 2_000_000


def with_group_totals(
    rows: DataFrame, key: str, row_count: int, **totals: Column
) -> DataFrame:
    """Add a column for each named aggregate, computed over the rows with the same ``key``. Null keys form one group.

    A window is cheapest, but it processes each group in a single task. It is therefore used only if ``row_count``, an
    upper bound on group size, is within ``spark.tillroll.windowRows``. Otherwise totals are aggregated and joined back.
    """
    if row_count <= int(
        rows.sparkSession.conf.get(WINDOW_SETTING, str(DEFAULT_WINDOW_ROWS))
    ):
        window = Window.partitionBy(key)
        return rows.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in totals.items()}
        )
    rows = checkpoint(rows)
    group_totals = rows.groupBy(key).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return Lookup.of(
        group_totals.dropna("all", subset=list(totals)), key, null_safe=True
    ).join(rows)
