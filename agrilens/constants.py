"""Names and code lists shared by every stage of the crop panel pipeline.

The raw extract is a statistics-service response: an array of records with 13
text keys.  Everything downstream works on English column names.
"""

from __future__ import annotations

# The 13 keys of a raw response record, in the order the service delivers them.
RAW_KEYS = (
    "NC", "NN", "MC", "MN", "V",
    "D1C", "D1N", "D2C", "D2N", "D3C", "D3N", "D4C", "D4N",
)

# Keys a response file must carry (in at least one record) to feed the panel.
REQUIRED_KEYS = ("V", "D1N", "D2C", "D3C", "D3N", "D4C", "D4N")

# Value sentinels of the service: a dash is a true zero; these mean "not available".
ZERO_SENTINEL = "-"
MISSING_SENTINELS = ("..", "...", "X", "x")

# A plain decimal number: optional minus, digits, optional fraction. \z ends the whole text; $ would
# also match before a final newline.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# The five panel measures, in panel column order.
MEASURES = ("planted_area", "harvested_area", "quantity", "yield_rate", "output_value")

PANEL_KEYS = ("product", "entity_id", "entity_name", "year")
PANEL_COLUMNS = ("year", "entity_id", "entity_name", "product") + MEASURES

#: One series: an entity's values of a product under one name, a value a year at most.
SERIES_KEYS = ("product", "entity_id", "entity_name")

FEATURE_KEYS = ("entity_id", "entity_name", "product")
FEATURE_VALUES = (
    "mean_quantity", "mean_area", "median_yield", "mean_value", "volatility",
    "cagr_quantity", "cagr_yield", "slope", "relative_slope", "mean_share", "mean_area_loss",
)
FEATURE_COLUMNS = FEATURE_KEYS + FEATURE_VALUES

# Features given to k-means and the scalers.
MODEL_FEATURES = (
    "mean_quantity", "median_yield", "cagr_quantity", "cagr_yield",
    "relative_slope", "volatility", "mean_area_loss",
)
# Features shown for a segment member and averaged per cluster.
PROFILE_FEATURES = (
    "mean_quantity", "median_yield", "cagr_quantity", "cagr_yield",
    "slope", "volatility", "mean_area_loss",
)
# Features compared pairwise in the correlation matrices.
CORRELATION_FEATURES = (
    "mean_quantity", "mean_area", "median_yield", "mean_value", "volatility",
    "cagr_quantity", "cagr_yield", "slope", "mean_share", "mean_area_loss",
)

# Routes the analysis service answers.
ROUTES = ("/series", "/ranking", "/clusters", "/metadata")

# Risk quadrants, most urgent first.
QUADRANTS = ("high_both", "high_volatility", "high_loss", "low_both")
