"""Incremental plans: restarts, replays, late and repeated files give what a full rebuild gives."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from agrilens.operators import ingest
from agrilens.plans import jobs, refresh
from agrilens.sources import payloads as landed
from agrilens.sources import store, tables
from oracle import assert_same

PANEL_KEY = ["product", "entity_id", "entity_name", "year"]


def _drop(df, folder, name):
    """Land ``df`` as one Parquet file directly in ``folder`` (the stream watches files, not subfolders)."""
    staging = tempfile.mkdtemp(prefix="drop-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "part"))
    part = [f for f in os.listdir(os.path.join(staging, "part")) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, "part", part), os.path.join(folder, f"{name}.parquet"))


def test_merge_is_idempotent_and_scoped(spark, small_dir):
    out = tempfile.mkdtemp(prefix="merge-")
    refresh.build_and_store_panel(spark, small_dir, out, include_landed=False)
    refresh.build_and_store_features(spark, out)
    path = refresh.paths(out)["panel"]
    before = store.manifest(spark, path).parts
    changed = refresh.merge_new_deliveries(spark, small_dir, out)
    ok_products = {r["product"] for r in jobs.audit_payloads(spark, small_dir).where(F.col("status") == "ok").collect()}
    assert changed and set(changed) <= ok_products
    after = store.manifest(spark, path).parts
    assert {p for p in after if after[p] != before.get(p)} == set(changed)
    assert_same(refresh.stored_panel(spark, out), jobs.panel(spark, small_dir).toPandas(), PANEL_KEY)
    archived = spark.read.parquet(refresh.paths(out)["archive"]).count()
    assert refresh.merge_new_deliveries(spark, small_dir, out) == []
    assert store.manifest(spark, path).parts == after
    assert spark.read.parquet(refresh.paths(out)["archive"]).count() == archived
    # The second merge found nothing to do, but the features are still behind the first.
    refreshed = refresh.refresh_features(spark, out)
    assert_same(refreshed, jobs.features(spark, small_dir).toPandas(), ["entity_id", "entity_name", "product"], rel=1e-9)
    version = store.manifest(spark, refresh.paths(out)["features"]).number
    refresh.refresh_features(spark, out)
    assert store.manifest(spark, refresh.paths(out)["features"]).number == version


def _folder(landed, spark, small_dir):
    """A source folder (made up for the test) whose archive is empty and whose landed files are ``landed``."""
    folder = tempfile.mkdtemp(prefix="source-")
    spark.createDataFrame([], tables.ARCHIVE_SCHEMA).write.parquet(os.path.join(folder, "survey_cells.parquet"))
    tables.read_variable_codes(spark, small_dir).write.parquet(os.path.join(folder, "variable_codes.parquet"))
    rows = [(name, "soy", None, json.dumps(body) if isinstance(body, list) else body) for name, body in landed]
    spark.createDataFrame(rows, tables.PAYLOAD_SCHEMA).write.parquet(os.path.join(folder, "payloads.parquet"))
    return folder


def _body(code, value, name="Alpha", **more):
    record = {"V": value, "D1N": "2020", "D2C": code, "D3C": "41", "D3N": name, "D4C": "1", "D4N": "soy", **more}
    return [dict.fromkeys(record, "caption"), record]


def _quantity(spark, out):
    return [r["quantity"] for r in refresh.stored_panel(spark, out).collect()]


def test_files_that_land_out_of_path_order_merge_like_a_rebuild(spark, small_dir):
    code = {m: c for c, m in ingest.measure_codes(tables.read_variable_codes(spark, small_dir))}["quantity"]
    late, early = ("landed/b.json", _body(code, "200")), ("landed/a.json", _body(code, "100"))
    out = tempfile.mkdtemp(prefix="order-")
    refresh.build_and_store_panel(spark, _folder([late], spark, small_dir), out)
    assert _quantity(spark, out) == [200.0]
    assert refresh.merge_new_deliveries(spark, _folder([early], spark, small_dir), out) == ["soy"]
    assert _quantity(spark, out) == [100.0]
    # A file whose required key is null in every record has the key, but no archived column does.
    nulls = _body(code, "50", D4C=None)
    nulls[0]["D4C"] = None
    refresh.merge_new_deliveries(spark, _folder([("landed/0.json", nulls)], spark, small_dir), out)
    rebuilt = tempfile.mkdtemp(prefix="rebuilt-")
    refresh.build_and_store_panel(spark, _folder([late, early, ("landed/0.json", nulls)], spark, small_dir), rebuilt)
    assert _quantity(spark, out) == _quantity(spark, rebuilt)


def test_a_stop_before_publication_leaves_the_old_table(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="stop-")
    refresh.build_and_store_panel(spark, small_dir, out, include_landed=False)
    before = refresh.stored_panel(spark, out).toPandas()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.merge_new_deliveries(spark, small_dir, out)
    assert_same(refresh.stored_panel(spark, out), before, PANEL_KEY)
    refresh.merge_new_deliveries(spark, small_dir, out)
    assert_same(refresh.stored_panel(spark, out), jobs.panel(spark, small_dir).toPandas(), PANEL_KEY)


def test_an_empty_panel_is_an_error_and_a_missing_one_too(spark, small_dir):
    out = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(FileNotFoundError):
        refresh.build_and_store_features(spark, out)
    refresh.build_and_store_panel(spark, small_dir, out)
    version = store.manifest(spark, refresh.paths(out)["panel"])
    with pytest.raises(RuntimeError, match="empty"):
        refresh.build_and_store_panel(spark, _folder([("landed/a.json", None)], spark, small_dir), out)
    assert store.manifest(spark, refresh.paths(out)["panel"]) == version


def test_resume_reuses_the_panel_and_redoes_what_is_older(spark, small_dir):
    out = tempfile.mkdtemp(prefix="resume-")
    p = refresh.paths(out)
    refresh.build_and_store_panel(spark, small_dir, out, include_landed=False)
    refresh.resume_refresh(spark, small_dir, out, n_init=2)
    # A newer refresh stopped after its panel: the features and segments of the older run must go.
    refresh.build_and_store_panel(spark, small_dir, out)
    panel, segments = store.manifest(spark, p["panel"]), store.manifest(spark, p["segments"])
    resumed = refresh.resume_refresh(spark, small_dir, out, n_init=2)
    assert store.manifest(spark, p["panel"]) == panel
    assert store.manifest(spark, p["segments"]).number == segments.number + 1
    assert_same(resumed.drop("cluster"), jobs.features(spark, small_dir).toPandas(), ["entity_id", "entity_name", "product"])
    refresh.resume_refresh(spark, small_dir, out, n_init=2)
    assert store.manifest(spark, p["segments"]).number == segments.number + 1


def test_landed_bodies_are_judged_strictly(spark):
    """Made-up bodies: each with its status, its number of elements and how many records it gives the archive."""
    full = json.dumps(_body("1", "2"))
    cases = [
        (None, "missing", 0, 0), ("", "malformed", 0, 0), ("[]", "empty", 0, 0), (full, "ok", 2, 2),
        (full + " xyz", "malformed", 0, 0), (full + full, "malformed", 0, 0), (full + "," + full, "malformed", 0, 0),
        (full[:-3], "malformed", 0, 0), (full.replace('"', "'"), "malformed", 0, 0), ('{"V": "1"}', "malformed", 0, 0),
        (json.dumps([json.dumps(r) for r in _body("1", "2")]), "invalid", 2, 0),  # strings that hold objects' texts
        (json.dumps([*_body("1", "2"), json.dumps(_body("1", "2")[0])]), "ok", 3, 0),
        ("[1, 2]", "invalid", 2, 0), ("[null]", "invalid", 1, 0), ('[{"V": "1"}]', "invalid", 1, 1),
    ]
    rows = [(f"landed/{i:02d}.json", "soy", None, body) for i, (body, *_) in enumerate(cases)]
    table = spark.createDataFrame(rows + rows[3:4], tables.PAYLOAD_SCHEMA)
    audit = {r["file"]: (r["status"], r["records"], r["copies"]) for r in landed.audit_payloads(table).collect()}
    archived = {r["file"]: r["count"] for r in landed.archive_payloads(table).groupBy("file").count().collect()}
    for i, ((file, *_), (_, status, records, kept)) in enumerate(zip(rows, cases)):
        assert audit[file] == (status, records, 2 if i == 3 else 1), cases[i]
        assert archived.get(file, 0) == kept, cases[i]
