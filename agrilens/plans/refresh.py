"""Stored panel, features and segments: full refresh, resuming, merging new deliveries.

Layout under an output folder ``out`` (see ``sources.store`` for how a table is kept)::

    out/panel       panel rows with the record behind each measure, by product
    out/features    features, by product
    out/segments    segments (features and cluster), by product
    out/archive     raw records of landed files, by product
    out/audit       every landed file with its status; out/quarantine has those that aren't ok

Each table remembers which version of its source every product was computed from. Whatever was stopped in
between, the next run compares versions and redoes what is behind.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.config import fresh_folder, hold, small_side
from agrilens.constants import PANEL_COLUMNS
from agrilens.operators import clustering, ingest, renames, stability
from agrilens.operators import features as feat
from agrilens.operators.provenance import TRACED_SCHEMA, merge_traced, traced_panel
from agrilens.sources import payloads as landed
from agrilens.sources import store, tables

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("copies", T.LongType()),
    T.StructField("records", T.LongType()), T.StructField("status", T.StringType()),
])


def paths(out: str) -> dict[str, str]:
    base = out.rstrip("/")
    return {name: f"{base}/{name}" for name in ("panel", "features", "segments", "archive", "audit", "quarantine")}


def stored_panel(spark: SparkSession, out: str) -> DataFrame:
    return store.read_table(spark, paths(out)["panel"], store.PANEL_SCHEMA)


# --- landed files ----------------------------------------------------------------------

def store_audit(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Audit every landed file, store the result, and set the files aside that may not feed the panel."""
    p = paths(out)
    store.write_table(landed.audit_payloads(tables.read_payloads(spark, source_dir)), p["audit"], partition_by=None)
    audit = store.read_table(spark, p["audit"], AUDIT_SCHEMA)
    store.write_table(audit.where(F.col("status") != landed.STATUS_OK), p["quarantine"], partition_by=None)
    for r in audit.groupBy("status").count().collect():
        if r["status"] != landed.STATUS_OK:
            log.warning("%s landed files are %s; see %s", r["count"], r["status"], p["quarantine"])
    return audit


def archive_landed(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Append the records of all parseable landed files to the archive, each file once; returns the archive."""
    path = paths(out)["archive"]
    records = landed.archive_payloads(tables.read_payloads(spark, source_dir))
    if store.path_exists(spark, path):
        known = spark.read.schema(tables.ARCHIVE_SCHEMA).parquet(path).select("file").distinct()
        records = records.join(small_side(known), "file", "left_anti").select(*tables.ARCHIVE_SCHEMA.names)
    store.append_table(records, path)
    return spark.read.schema(tables.ARCHIVE_SCHEMA).parquet(path).select(*tables.ARCHIVE_SCHEMA.names)


# --- full build ------------------------------------------------------------------------

def build_and_store_panel(spark: SparkSession, source_dir: str, out: str, include_landed: bool = True) -> DataFrame:
    """Build the panel from every valid raw file and replace the stored one.

    Invalid, empty and missing files are skipped with a warning. An empty panel is an error and
    leaves the stored one as it was.
    """
    raw = tables.read_archive(spark, source_dir)
    if include_landed:
        store_audit(spark, source_dir, out)
        raw = raw.unionByName(landed.ok_payload_records(tables.read_payloads(spark, source_dir)))
    validity = hold(ingest.file_validity(raw))
    if skipped := validity.where("not valid").count():
        log.warning("%s archived files lack a required key and are skipped", skipped)
    panel = traced_panel(raw, ingest.measure_codes(tables.read_variable_codes(spark, source_dir)), validity)
    parts = store.write_data(panel, paths(out)["panel"])
    if not parts:
        raise RuntimeError("the panel is empty; the stored one was left as it was")
    store.publish(spark, paths(out)["panel"], parts)
    return stored_panel(spark, out)


def _versions(spark: SparkSession, path: str) -> dict[str, str]:
    current = store.manifest(spark, path)
    if current is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return current.parts


def refresh_by_product(
    spark: SparkSession, source: tuple[str, T.StructType], path: str, compute: Callable[[DataFrame], DataFrame]
) -> None:
    """Recompute a stored table for each product whose source table has changed since; for all, if nothing is stored."""
    current = _versions(spark, source[0])
    done = store.manifest(spark, path) or store.Manifest()
    behind = {product: folder for product, folder in current.items() if done.sources.get(product) != folder}
    if behind or not done.number:
        rows = store.read_parts(spark, source[0], behind, source[1])
        store.publish(spark, path, store.write_data(compute(rows), path), behind, whole=False)


def refresh_features(spark: SparkSession, out: str) -> DataFrame:
    """Recompute the stored features of each product whose panel has changed since; all, if none are stored.

    A product is computed as a whole, because a revised quantity changes every share of its year.
    A missing panel is an error.
    """
    p = paths(out)
    refresh_by_product(spark, (p["panel"], store.PANEL_SCHEMA), p["features"], feat.build_features)
    return store.read_table(spark, p["features"], store.FEATURES_SCHEMA)


def build_and_store_features(spark: SparkSession, out: str) -> DataFrame:
    """Compute the features of the whole stored panel (a missing panel is an error) and replace the stored ones."""
    p = paths(out)
    versions = _versions(spark, p["panel"])
    panel = store.read_parts(spark, p["panel"], versions, store.PANEL_SCHEMA)
    store.write_table(feat.build_features(panel), p["features"], sources=versions)
    return store.read_table(spark, p["features"], store.FEATURES_SCHEMA)


def build_and_store_segments(spark: SparkSession, out: str, k=4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Segment the stored features, replace the stored segments, and report each product's silhouette."""
    p = paths(out)
    versions = _versions(spark, p["features"])
    features = store.read_parts(spark, p["features"], versions, store.FEATURES_SCHEMA)
    segments, silhouettes = clustering.segment(features, k=k, n_init=n_init, seed=seed)
    store.write_table(segments, p["segments"], sources=versions)
    for r in silhouettes.collect():
        log.info("silhouette of %s: %s over %s points", r["product"], r["silhouette"], r["points"])
    return store.read_table(spark, p["segments"], store.SEGMENTS_SCHEMA)


def full_refresh(spark: SparkSession, source_dir: str, out: str, k=4, n_init: int = 10) -> DataFrame:
    """Raw files to stored panel, features and segments; each table is written after its stage."""
    build_and_store_panel(spark, source_dir, out)
    build_and_store_features(spark, out)
    return build_and_store_segments(spark, out, k=k, n_init=n_init)


def resume_refresh(spark: SparkSession, source_dir: str, out: str, k=4, n_init: int = 10) -> DataFrame:
    """Finish a stopped refresh: reuse the stored panel, and redo only what is absent or older than its source."""
    p = paths(out)
    if not store.is_stored(spark, p["panel"]):
        build_and_store_panel(spark, source_dir, out)
    refresh_features(spark, out)
    segments = store.manifest(spark, p["segments"])
    if segments is None or segments.sources != _versions(spark, p["features"]):
        return build_and_store_segments(spark, out, k=k, n_init=n_init)
    return store.read_table(spark, p["segments"], store.SEGMENTS_SCHEMA)


# --- merging new deliveries ------------------------------------------------------------

def merge_table(spark: SparkSession, path: str, new_rows: DataFrame, schema: T.StructType) -> list[str]:
    """Merge traced rows into the stored table at ``path``; returns the products whose rows changed.

    Only products with new rows are read, and only changed ones get a new version, so merging the
    same rows again changes nothing. All changes appear at once.
    """
    versions = _versions(spark, path)
    fresh = store.write_data(new_rows, path)
    if not fresh:
        return []
    new = store.read_parts(spark, path, fresh, schema)
    old = store.read_parts(spark, path, {p: v for p, v in versions.items() if p in fresh}, schema)
    merged = store.write_data(merge_traced(old, new), path)
    marked = T.StructType([T.StructField("product", T.StringType()), T.StructField("changed", T.BooleanType())])
    changed = [
        part for part, folder in merged.items()
        if not store.read_parts(spark, path, {part: folder}, marked).where("changed").isEmpty()
    ]
    if changed:
        store.publish(spark, path, {part: merged[part] for part in changed}, whole=False)
    return sorted(changed)


def merge_records(spark: SparkSession, records: DataFrame, codes: list[tuple[str, str]], out: str) -> list[str]:
    """Merge archive records into the stored panel; returns the products whose rows changed."""
    return merge_table(spark, paths(out)["panel"], traced_panel(records, codes), TRACED_SCHEMA)


def merge_new_deliveries(spark: SparkSession, source_dir: str, out: str) -> list[str]:
    """Archive the landed files and merge the 'ok' ones into the stored panel; returns the changed products."""
    store_audit(spark, source_dir, out)
    archive_landed(spark, source_dir, out)
    records = landed.ok_payload_records(tables.read_payloads(spark, source_dir))
    return merge_records(spark, records, ingest.measure_codes(tables.read_variable_codes(spark, source_dir)), out)


# --- jobs over a source folder, each into a new output folder ----------------------------

def build_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the panel of all valid raw files."""
    return build_and_store_panel(spark, source_dir, fresh_folder(spark, "panel")).select(*PANEL_COLUMNS)


def continuous_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel, then give each entity's series under its latest name."""
    out = fresh_folder(spark, "continuous")
    build_and_store_panel(spark, source_dir, out)
    return renames.continuous_panel(store.read_table(spark, paths(out)["panel"], TRACED_SCHEMA))


def build_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel, then compute and store the features from it."""
    out = fresh_folder(spark, "features")
    build_and_store_panel(spark, source_dir, out)
    return build_and_store_features(spark, out)


def audit_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the landed files, store the audit and quarantine what isn't ok."""
    return store_audit(spark, source_dir, fresh_folder(spark, "audit"))


def archive_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the records of the landed files to an archive."""
    return archive_landed(spark, source_dir, fresh_folder(spark, "archive"))


def segment_entities_job(spark: SparkSession, source_dir: str, k=4, n_init: int = 10) -> DataFrame:
    """Store panel and features, then segment them, store the segments and report their silhouettes."""
    return full_refresh(spark, source_dir, fresh_folder(spark, "segments"), k=k, n_init=n_init)


def segment_stability_job(spark: SparkSession, source_dir: str, resamples: int = 50) -> DataFrame:
    """Refresh the stored segments, then show how firmly each entity belongs to its own."""
    return stability.segment_stability(full_refresh(spark, source_dir, fresh_folder(spark, "stability")), resamples)


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh folder; returns the stored segments."""
    return full_refresh(spark, source_dir, fresh_folder(spark, "full-refresh"))


def resume_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after its panel stage, then resumed: the stored panel is reused."""
    out = fresh_folder(spark, "resume-refresh")
    build_and_store_panel(spark, source_dir, out)
    return resume_refresh(spark, source_dir, out)


def merge_new_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive-only panel stored first, then the landed files merged into it; returns the stored panel."""
    out = fresh_folder(spark, "merge")
    build_and_store_panel(spark, source_dir, out, include_landed=False)
    merge_new_deliveries(spark, source_dir, out)
    return stored_panel(spark, out)


def refresh_features_after_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of the archive-only panel stored, landed files merged, changed products refreshed."""
    out = fresh_folder(spark, "merge-features")
    build_and_store_panel(spark, source_dir, out, include_landed=False)
    build_and_store_features(spark, out)
    merge_new_deliveries(spark, source_dir, out)
    return refresh_features(spark, out)
