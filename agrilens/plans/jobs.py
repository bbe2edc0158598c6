"""Jobs over a source folder: each takes (spark, source_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the raw
tables of the folder and compose the operators; nothing is collected except the
fixed lookup tables.  The panel and the features, which most jobs read more
than once, are written once to the shared work folder and read back, so the
raw archive is scanned and pivoted once per job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.config import fresh_folder, materialize
from agrilens.constants import FEATURE_KEYS, MODEL_FEATURES
from agrilens.operators import clustering, estimates, forecast, insurance, risk, scaling, trend_breaks
from agrilens.operators import correlation as corr
from agrilens.operators import features as feat
from agrilens.operators import ingest
from agrilens.operators import panel_queries as pq
from agrilens.operators import requests as reqs
from agrilens.sources import payloads as landed
from agrilens.sources import store, tables

log = logging.getLogger(__name__)


def raw_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived records plus the records of 'ok' landed files, in the archive layout."""
    archive = tables.read_archive(spark, source_dir)
    fresh = landed.ok_payload_records(tables.read_payloads(spark, source_dir))
    return archive.unionByName(fresh)


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel of every valid archived and landed file, written once and read back."""
    built = ingest.build_panel(raw_records(spark, source_dir), tables.read_variable_codes(spark, source_dir))
    return materialize(built, "panel")


def features_of(panel_rows: DataFrame) -> DataFrame:
    """The feature table of a panel, written once and read back."""
    return materialize(feat.build_features(panel_rows), "features")


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table of the full panel."""
    return features_of(panel(spark, source_dir))


def panel_and_features(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The panel and its features, each built once."""
    p = panel(spark, source_dir)
    return p, features_of(p)


def clean_long_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.clean_long_cells(raw_records(spark, source_dir))


def audit_archive_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.audit_archive_files(tables.read_archive(spark, source_dir))


def audit_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.audit_payloads(tables.read_payloads(spark, source_dir))


def archive_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.archive_payloads(tables.read_payloads(spark, source_dir))


def audit_value_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.audit_value_tokens(tables.read_archive(spark, source_dir))


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.raw_quality_report(tables.read_archive(spark, source_dir))


def conflicting_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_records(spark, source_dir)
    files = ingest.numbered_files(ingest.valid_files(raw))
    return ingest.conflicting_cells(ingest.decode_records(raw, files, ordered=True), files)


def delivery_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    cells = ingest.decode_records(raw_records(spark, source_dir), ordered=True)
    return ingest.delivery_impact(cells, ingest.measure_codes(tables.read_variable_codes(spark, source_dir)))


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    archives = [tables.read_source(spark, source_dir, name) for name in ("survey_cells", "wide_cells")]
    archives.append(landed.archive_payloads(tables.read_payloads(spark, source_dir)))
    return ingest.unmapped_codes(archives, tables.read_variable_codes(spark, source_dir))


def entity_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.entity_name_changes(panel(spark, source_dir))


def panel_area_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.panel_area_loss(panel(spark, source_dir))


def market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.market_share(panel(spark, source_dir))


def product_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.product_means(panel(spark, source_dir))


def year_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.year_total(panel(spark, source_dir), tables.read_crop_codes(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.profile_table(panel(spark, source_dir))


def feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.profile_table(features(spark, source_dir))


def metadata_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.metadata_catalogue(panel(spark, source_dir))


def entity_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.entity_directory(panel(spark, source_dir))


def entity_series(spark: SparkSession, source_dir: str, entity_id: int | None = None, product: str | None = None) -> DataFrame:
    return pq.entity_series(panel(spark, source_dir), entity_id, product)


def search_entity_names(spark: SparkSession, source_dir: str, pattern: str = "Nova", year: int = 2020) -> DataFrame:
    return pq.search_entity_names(panel(spark, source_dir), pattern, year)


def production_ranking(spark: SparkSession, source_dir: str, metric: str = "quantity", product=None, year=None) -> DataFrame:
    return pq.production_ranking(panel(spark, source_dir), metric, product, year)


def top_producers(spark: SparkSession, source_dir: str, k: int = 10, product=None, year=None) -> DataFrame:
    return pq.top_producers(panel(spark, source_dir), k, product, year)


def commercial_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.commercial_overview(panel(spark, source_dir))


def top_growth(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return pq.top_growth(features(spark, source_dir), k)


def growth_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.growth_kpis(features(spark, source_dir))


def leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return pq.leaders(features(spark, source_dir))


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaling.scaled_features(features(spark, source_dir))


def approx_robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaling.scaled_features(features(spark, source_dir), approximate=True)


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaling.standard_scale(features(spark, source_dir).select(*FEATURE_KEYS, *MODEL_FEATURES))


def scaling_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return scaling.scaling_summary(features(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return corr.correlation_matrix(features(spark, source_dir))


def correlation_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return corr.correlation_by_group(features(spark, source_dir))


def kmeans_by_product(spark: SparkSession, source_dir: str, k=4, n_init: int = 10) -> DataFrame:
    return clustering.kmeans_by_product(robust_scale(spark, source_dir), k=k, n_init=n_init)


def k_sweep(spark: SparkSession, source_dir: str, n_init: int = 10) -> DataFrame:
    return clustering.k_sweep(robust_scale(spark, source_dir), n_init=n_init)


def segment_quality(spark: SparkSession, source_dir: str, k=4, n_init: int = 10) -> DataFrame:
    """Per product: clusters, points, inertia and silhouette of the k-means segmentation.

    Both are measured in the robust-scaled space the segmentation was fitted
    in, over the rows that received a label.
    """
    scaled = materialize(scaling.scaled_features(features(spark, source_dir)), "scaled")
    labels = clustering.kmeans_by_product(scaled, k=k, n_init=n_init).where("raw_cluster IS NOT NULL")
    labelled = scaled.join(labels, list(FEATURE_KEYS))
    cost = clustering.inertia(labelled, label="raw_cluster")
    sil = clustering.silhouette(labelled, label="raw_cluster")
    return cost.join(sil, "product", "full").select("product", "clusters", "points", "inertia", "silhouette")


def risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_score(features(spark, source_dir))


def risk_quadrant(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_quadrant(features(spark, source_dir))


def risk_quadrant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_quadrant_counts(features(spark, source_dir))


def risk_filter(spark: SparkSession, source_dir: str, volatility_pct=(0, None), loss_pct=(0, None)) -> DataFrame:
    return risk.risk_filter(features(spark, source_dir), volatility_pct, loss_pct)


def risk_kpis(spark: SparkSession, source_dir: str, volatility_pct=(0, None), loss_pct=(0, None)) -> DataFrame:
    return risk.risk_kpis(features(spark, source_dir), volatility_pct, loss_pct)


def validated_requests(spark: SparkSession, source_dir: str, p: DataFrame) -> DataFrame:
    """Request statuses against panel ``p``; products with segment rows are those with feature rows.

    Every feature row is segmented, and a product has feature rows exactly when
    one of its panel rows has all feature keys, so no feature aggregate is needed.
    """
    keyed = p.where(F.col("entity_id").isNotNull() & F.col("entity_name").isNotNull() & F.col("product").isNotNull())
    segmented = reqs.segmented_products(keyed)
    return reqs.validate_requests(tables.read_requests(spark, source_dir), p, segmented)


def validate_api_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request statuses; products with segment rows are those with feature rows (every row is segmented)."""
    return validated_requests(spark, source_dir, panel(spark, source_dir))


def answer_series_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    p = panel(spark, source_dir)
    return reqs.answer_series(validated_requests(spark, source_dir, p), p)


def answer_ranking_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    p = panel(spark, source_dir)
    return reqs.answer_ranking(validated_requests(spark, source_dir, p), p)


def answer_metadata_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return reqs.answer_metadata(tables.read_requests(spark, source_dir), panel(spark, source_dir))


def insurance_rates(spark: SparkSession, source_dir: str, coverage: float = 0.7) -> DataFrame:
    return insurance.insurance_rates(panel(spark, source_dir), coverage)


def level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return trend_breaks.trend_breaks(panel(spark, source_dir))


def forecast_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the forecast of every series and report how the test year's came out."""
    path = f"{fresh_folder(spark, 'forecast')}/forecast"
    found = forecast.forecast_production(panel(spark, source_dir))
    store.write_table(found, path)
    stored = store.read_table(spark, path, found.schema)
    for r in forecast.forecast_quality(stored).collect():
        log.info("%s: median error %s, %s of %s series within the range", r["product"], r["median_error"], r["coverage"], r["series"])
    return stored.drop("size")


def fill_missing_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a copy of the panel without gaps; returns the estimates with held-out values beside them."""
    known = panel(spark, source_dir)
    store.write_table(estimates.filled_panel(known), f"{fresh_folder(spark, 'filled')}/panel")
    cells = materialize(estimates.checked_estimates(known), "estimates")
    for r in estimates.estimate_quality(cells).collect():
        log.info("%s: median error %s of the mean over %s held-out cells", r["measure"], r["median_error"], r["cells"])
    return cells
