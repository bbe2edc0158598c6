"""Queries over the panel and the feature table: catalogue, series, rankings, totals, leaders.

Argument rules follow the analysis service: text parameters are lower-cased
and stripped, unknown products, metrics or years raise ``ValueError`` listing
the valid choices, and valid arguments that match nothing give an empty result.
The catalogue (products and years) is the only thing collected to the driver;
it is bounded by the crop list and the calendar, never by the entity count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.constants import MEASURES, PANEL_COLUMNS
from agrilens.operators.ordering import number_within

RANKING_COLUMNS = ("product", "year", "position", "entity_id", "entity_name", "metric_value")


@dataclass(frozen=True)
class Catalogue:
    products: list[str]
    years: list[int]


def catalogue(panel: DataFrame) -> Catalogue:
    """Sorted distinct products and years of the panel (a one-row aggregate)."""
    row = panel.agg(
        F.sort_array(F.collect_set("product")).alias("products"),
        F.sort_array(F.collect_set("year")).alias("years"),
    ).first()
    return Catalogue(list(row["products"] or []), list(row["years"] or []))


def normalise(text: str | None) -> str | None:
    return None if text is None else str(text).strip().lower()


def check_product(product: str | None, cat: Catalogue) -> str | None:
    p = normalise(product)
    if p is not None and p not in cat.products:
        raise ValueError(f"unknown product {product!r}; valid products: {', '.join(cat.products)}")
    return p


def check_metric(metric: str) -> str:
    m = normalise(metric)
    if m not in MEASURES:
        raise ValueError(f"unknown metric {metric!r}; valid metrics: {', '.join(MEASURES)}")
    return m


def check_year(year, cat: Catalogue) -> int | None:
    if year is None:
        return None
    y = int(year)
    if y not in cat.years:
        raise ValueError(f"unknown year {year!r}; valid years: {', '.join(map(str, cat.years))}")
    return y


def zero_fill(df: DataFrame, columns) -> DataFrame:
    """NULL to 0.0 in the given measure columns; for display only, never for stored tables."""
    return df.fillna(0.0, subset=list(columns))


def entity_series(panel: DataFrame, entity_id: int | None = None, product: str | None = None) -> DataFrame:
    """Panel rows matching the optional entity and product, NULL measures shown as 0.0."""
    rows = panel
    if product is not None:
        rows = rows.where(F.col("product") == check_product(product, catalogue(panel)))
    if entity_id is not None:
        rows = rows.where(F.col("entity_id") == F.lit(int(entity_id)))
    return zero_fill(rows.select(*PANEL_COLUMNS), MEASURES)


def search_entity_names(panel: DataFrame, pattern: str = "Nova", year: int = 2020) -> DataFrame:
    """Panel rows of ``year`` whose name contains a match of the regular expression (case-sensitive)."""
    return panel.where(F.col("entity_name").rlike(pattern) & (F.col("year") == F.lit(int(year)))).select(
        *PANEL_COLUMNS
    )


def ranking_order(metric: str) -> list[Column]:
    """Metric descending with NULL after every value, then entity_id and name ascending."""
    return [F.col(metric).desc_nulls_last(), F.col("entity_id").asc_nulls_last(), F.col("entity_name").asc_nulls_last()]


def _ranking_input(panel: DataFrame, metric: str, product, year) -> tuple[DataFrame, str]:
    m = check_metric(metric)
    rows = panel
    if product is not None or year is not None:
        cat = catalogue(panel)
        p = check_product(product, cat)
        y = check_year(year, cat)
        if p is not None:
            rows = rows.where(F.col("product") == p)
        if y is not None:
            rows = rows.where(F.col("year") == y)
    return rows.select("product", "year", "entity_id", "entity_name", m), m


def production_ranking(panel: DataFrame, metric: str = "quantity", product: str | None = None, year=None) -> DataFrame:
    """Positions 1..n of the entities of each (product, year) by ``metric`` descending.

    Ranking sorts first and zero-fills after, so a missing value ranks below a
    true 0 yet shows as 0.0.  Positions come from a range-partitioned sort, so
    a large (product, year) never lands on one task.
    """
    rows, m = _ranking_input(panel, metric, product, year)
    numbered = number_within(rows, ["product", "year"], ranking_order(m))
    return numbered.select(
        "product", "year", "position", "entity_id", "entity_name",
        F.coalesce(F.col(m), F.lit(0.0)).alias("metric_value"),
    )


def top_producers(panel: DataFrame, k: int = 10, product: str | None = None, year=None) -> DataFrame:
    """The first ``k`` rows of the quantity ranking of each (product, year).

    ``row_number() <= k`` is planned as a group limit: each task keeps its own
    top k per group before the shuffle, so the shuffle carries at most k rows
    per group and task.
    """
    rows, m = _ranking_input(panel, "quantity", product, year)
    w = Window.partitionBy("product", "year").orderBy(*ranking_order(m))
    ranked = rows.withColumn("position", F.row_number().over(w).cast("bigint")).where(F.col("position") <= k)
    return ranked.select(
        "product", "year", "position", "entity_id", "entity_name",
        F.coalesce(F.col(m), F.lit(0.0)).alias("metric_value"),
    )


def product_means(panel: DataFrame) -> DataFrame:
    """Per product: mean quantity, planted area and yield (NULLs skipped), rounded half to even."""
    return panel.groupBy("product").agg(
        F.bround(F.avg("quantity"), 2).alias("mean_quantity"),
        F.bround(F.avg("planted_area"), 2).alias("mean_planted_area"),
        F.bround(F.avg("yield_rate"), 2).alias("mean_yield"),
    )


def year_total(panel: DataFrame, crop_codes: DataFrame) -> DataFrame:
    """Millions of tonnes per (crop-list product, panel year); 0 where nothing was reported."""
    years = catalogue(panel).years
    grid = crop_codes.select("product").distinct().withColumn(
        "year", F.explode(F.array(*[F.lit(int(y)).cast("bigint") for y in years]) if years else F.array().cast("array<bigint>"))
    )
    totals = panel.groupBy("product", "year").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    joined = grid.join(totals, ["product", "year"], "left")
    return joined.select(
        "product",
        "year",
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / 1e6).alias("total_mt"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: its SQL type name, the row count and the number of non-NULL values.

    One aggregate pass computes every count; the result is unpivoted to rows.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString().upper()).alias("type"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col(f"_nn_{i}").cast("bigint").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(entries))


def metadata_catalogue(panel: DataFrame) -> DataFrame:
    """One row: sorted products, ascending years and the number of (entity_id, name) pairs."""
    return panel.agg(
        F.sort_array(F.collect_set("product")).alias("products"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count_distinct("entity_id", "entity_name").cast("bigint").alias("entity_count"),
    )


def entity_directory(panel: DataFrame) -> DataFrame:
    """Distinct (entity_id, entity_name) pairs numbered by name in code-point order, then id."""
    pairs = panel.select("entity_id", "entity_name").where(
        F.col("entity_id").isNotNull() & F.col("entity_name").isNotNull()
    ).distinct()
    numbered = number_within(pairs, [], [F.col("entity_name").asc(), F.col("entity_id").asc()])
    return numbered.select("position", "entity_id", "entity_name")


def commercial_overview(panel: DataFrame) -> DataFrame:
    """Per (product, year): total in millions of tonnes, producing entities and the top producer.

    Totals are a hash aggregate; the leader is the first row of a window, which Spark cuts to one row
    per group and task before the shuffle.
    """
    q = F.col("quantity")
    totals = panel.groupBy("product", "year").agg(
        (F.sum(F.coalesce(q, F.lit(0.0))) / 1e6).alias("total_mt"),
        F.count_if(q > 0).cast("bigint").alias("producers"),
    )
    first = Window.partitionBy("product", "year").orderBy(*ranking_order("quantity"))
    leaders_by_year = panel.withColumn("_place", F.row_number().over(first)).where(F.col("_place") == 1)
    return totals.join(leaders_by_year, ["product", "year"]).select(
        "product",
        "year",
        "total_mt",
        "producers",
        F.col("entity_id").alias("leader_entity_id"),
        F.col("entity_name").alias("leader_entity_name"),
        F.coalesce(q, F.lit(0.0)).alias("leader_quantity"),
    )


def top_growth(features: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` entities with the largest slope (tonnes per year)."""
    w = Window.partitionBy("product").orderBy(
        F.col("slope").desc_nulls_last(), F.col("entity_id").asc(), F.col("entity_name").asc()
    )
    ranked = features.withColumn("position", F.row_number().over(w).cast("bigint")).where(F.col("position") <= k)
    return ranked.select("product", "position", "entity_id", "entity_name", "slope")


def growth_kpis(features: DataFrame) -> DataFrame:
    """Per product: entity count, mean CAGR of quantity and yield (NULL as 0) and their direction."""
    cq = F.avg(F.coalesce(F.col("cagr_quantity"), F.lit(0.0)))
    cy = F.avg(F.coalesce(F.col("cagr_yield"), F.lit(0.0)))
    agg = features.groupBy("product").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        cq.alias("mean_cagr_quantity"),
        cy.alias("mean_cagr_yield"),
    )
    return agg.withColumns(
        {
            "quantity_up": F.col("mean_cagr_quantity") >= 0,
            "yield_up": F.col("mean_cagr_yield") >= 0,
        }
    )


LEADER_METRICS = ("slope", "mean_area_loss", "volatility")


def leaders(features: DataFrame) -> DataFrame:
    """Per product, the entity with the largest slope, mean area loss and volatility (NULL as 0)."""
    aggs = []
    for m in LEADER_METRICS:
        v = F.coalesce(F.col(m), F.lit(0.0))
        best = F.min_by(F.struct("entity_id", "entity_name", v.alias("value")), F.struct(-v, "entity_id", "entity_name"))
        aggs.append(best.alias(m))
    per_product = features.groupBy("product").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}.entity_id").alias("entity_id"),
                F.col(f"{m}.entity_name").alias("entity_name"),
                F.col(f"{m}.value").alias("value"),
            )
            for m in LEADER_METRICS
        ]
    )
    return per_product.select("product", F.inline(rows))
