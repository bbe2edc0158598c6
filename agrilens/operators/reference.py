"""Reference SQL of the queries, for checking the Spark plans against an independent engine.

Each ``sql/<name>.sql`` file states one result in plain SQL over the source
tables (``survey_cells``, ``wide_cells``, ``payloads``, ``api_requests``, ``variable_codes``,
``crop_codes``, ``cluster_names``) and over the results it names.  ``DEPENDS``
lists those upstream results; ``reference_sql`` stacks them as CTEs so the
text runs as one statement, e.g. in DuckDB with the tables registered as views.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# result -> results its SQL reads (source tables are not listed)
DEPENDS: dict[str, tuple[str, ...]] = {
    "landed_records": (),
    "raw_records": ("landed_records",),
    "decoded_records": ("raw_records",),
    "clean_long_cells": ("decoded_records",),
    "build_panel": ("decoded_records",),
    "build_features": ("build_panel",),
    "archive_payloads": (),
    "audit_payloads": (),
    "audit_archive_files": (),
    "audit_value_tokens": (),
    "raw_quality_report": (),
    "conflicting_cells": ("decoded_records",),
    "delivery_impact": ("decoded_records",),
    "panel_as_of": ("decoded_records",),
    "insurance_rates": ("build_panel",),
    "unmapped_codes": ("archive_payloads",),
    "entity_name_changes": ("build_panel",),
    "panel_area_loss": ("build_panel",),
    "market_share": ("build_panel",),
    "product_means": ("build_panel",),
    "year_total": ("build_panel",),
    "column_profile": ("build_panel",),
    "feature_profile": ("build_features",),
    "metadata_catalogue": ("build_panel",),
    "entity_directory": ("build_panel",),
    "entity_series": ("build_panel",),
    "search_entity_names": ("build_panel",),
    "production_ranking": ("build_panel",),
    "top_producers": ("production_ranking",),
    "commercial_overview": ("build_panel", "production_ranking"),
    "top_growth": ("build_features",),
    "growth_kpis": ("build_features",),
    "leaders": ("build_features",),
    "robust_scale": ("build_features",),
    "standard_scale": ("build_features",),
    "scaling_summary": ("robust_scale", "standard_scale"),
    "correlation_matrix": ("build_features",),
    "correlation_by_product": ("build_features",),
    "risk_inputs": ("build_features",),
    "risk_score": ("risk_inputs",),
    "risk_quadrant": ("risk_inputs",),
    "risk_quadrant_counts": ("risk_inputs",),
    "risk_filter": ("risk_inputs",),
    "risk_kpis": ("risk_inputs",),
    "validate_api_requests": ("build_panel", "build_features"),
    "answer_series_requests": ("validate_api_requests", "entity_series"),
    "answer_ranking_requests": ("validate_api_requests",),
    "answer_metadata_requests": ("metadata_catalogue",),
}


@cache
def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """One SQL statement computing ``name`` from the source tables."""
    chain: list[str] = []
    _order(name, chain)
    upstream = chain[:-1]
    if not upstream:
        return sql_text(name)
    ctes = ",\n".join(f"{dep} AS (\n{sql_text(dep)}\n)" for dep in upstream)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql_text(name)}\n)"
