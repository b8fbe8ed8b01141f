"""Build the per-chart tables and a combined long-format table of all chart marks."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from filmledger.charts import bars, scatter


class _LayerSpec(NamedTuple):
    """A chart layer: its target chart, label and x columns, and the y column of each series."""

    chart: str
    label: str
    x: str | None
    series: dict[str, str]


def _bar_layer(chart: str, label: str, *columns: str) -> _LayerSpec:
    return _LayerSpec(chart, label, None, {column: column for column in columns})


_LAYERS = {
    "revenue_vs_budget": _LayerSpec(
        "revenue_vs_budget", "id", "budget_musd", {"film": "revenue_musd"}
    ),
    "regression_line": _LayerSpec(
        "revenue_vs_budget", "step", "budget_musd", {"trend": "fitted_revenue_musd"}
    ),
    "popularity_vs_rating": _LayerSpec(
        "popularity_vs_rating", "id", "vote_average", {"film": "popularity"}
    ),
    "roi_by_genre": _bar_layer("roi_by_genre", "genre", "mean_roi"),
    "yearly_trends": _bar_layer(
        "yearly_trends",
        "release_year",
        "mean_budget_musd",
        "mean_revenue_musd",
        "mean_profit_musd",
    ),
    "franchise_means": _bar_layer(
        "franchise_means", "type", *bars.FRANCHISE_BAR_COLUMNS
    ),
}


def build_chart_tables(films: DataFrame) -> dict[str, DataFrame]:
    """Build a table for each of the five charts, plus the revenue vs. budget regression line."""
    return {
        "revenue_vs_budget": scatter.revenue_vs_budget(films),
        "regression_line": scatter.regression_line(films),
        "popularity_vs_rating": scatter.popularity_vs_rating(films),
        "roi_by_genre": bars.roi_by_genre(films),
        "yearly_trends": bars.yearly_trends(films),
        "franchise_means": bars.franchise_means(films),
    }


def bar_sort_orders() -> dict[str, list[Column | str]]:
    """Return sort keys for the ``build_chart_tables`` outputs with a variable number of bars."""
    return {
        "roi_by_genre": [desc("mean_roi"), "genre"],
        "yearly_trends": ["release_year"],
    }


def build_chart_marks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ``build_chart_tables`` output to one (chart, series, label, x, y) row per mark."""
    layers = (_layer_marks(df, _LAYERS[name]) for name, df in tables.items())
    return reduce(DataFrame.union, layers)


def _layer_marks(df: DataFrame, layer: _LayerSpec) -> DataFrame:
    x = col(layer.x) if layer.x else lit(None).cast("double")
    series_structs = (
        struct(
            lit(layer.chart).alias("chart"),
            lit(series).alias("series"),
            col(layer.label).cast("string").alias("label"),
            x.alias("x"),
            col(y).alias("y"),
        )
        for series, y in layer.series.items()
    )
    return df.select(inline(array(*series_structs)))
