"""From raw archive records to the panel: file audit, long cells, pivot, raw-quality reports.

Grain of the panel: one row per (product, entity_id, entity_name, year) with
the five measures.  A measure takes the value of the earliest record by
(file, pos), so a later revision only fills what the first delivery lacked.

Scale notes.  The archive is the largest table and one state-total territory
can hold a large share of it.  Every aggregation here is a hash aggregate with
a partial (map-side) phase, so a hot key collapses to one row per map task
before the shuffle.  File validity is a per-file aggregate joined back as a
join, broadcast only after its row count is checked.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.config import BROADCAST_MAX_ROWS, FILES_MAX_ROWS, hold, small_side
from agrilens.constants import MEASURES, PANEL_COLUMNS, PANEL_KEYS, REQUIRED_KEYS
from agrilens.functions.cleaning import decode_value, is_plain_number, parse_digits, value_class
from agrilens.operators.ordering import number_within

# Positions are BIGINT, hence below 10**19, so file_order * 10**19 + pos orders
# records exactly as (file, pos) does, in one fixed-width DECIMAL(38, 0).
POSITION_SPAN = Decimal(10**19)


def delivery_of(file: Column) -> Column:
    """Delivery date of an archived file: the second '/'-separated segment of its path, NULL without one."""
    return F.get(F.split(file, "/", -1), F.lit(1))


def audit_archive_files(archive: DataFrame) -> DataFrame:
    """One row per archived file: rows, distinct records, caption, keys absent everywhere, status.

    A file whose required key is NULL in every record is 'invalid' and never
    feeds the panel.
    """
    per_file = archive.groupBy("file", "product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pos").alias("records"),
        F.bool_or(F.col("pos") == 0).alias("has_caption"),
        *[(F.count(k) == 0).alias(f"_absent_{k}") for k in REQUIRED_KEYS],
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_absent_{k}"), F.lit(k)) for k in REQUIRED_KEYS])
    )
    return per_file.select(
        "file",
        "product",
        delivery_of(F.col("file")).alias("delivery"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("records").cast("bigint").alias("records"),
        F.coalesce("has_caption", F.lit(False)).alias("has_caption"),
        missing.alias("missing_keys"),
        F.when(F.size(missing) > 0, F.lit("invalid")).otherwise(F.lit("ok")).alias("status"),
    )


def file_validity(archive: DataFrame) -> DataFrame:
    """Each file of the archive, its last position, and whether it may feed the panel: every required key is there in some record."""
    present = archive.groupBy("file").agg(*[F.count(k).alias(k) for k in REQUIRED_KEYS], F.max("pos").alias("last_pos"))
    valid = reduce(Column.__and__, [F.col(k) > 0 for k in REQUIRED_KEYS])
    return present.select("file", valid.alias("valid"), "last_pos")


def valid_files(archive: DataFrame) -> DataFrame:
    """Files of the archive that may feed the panel."""
    return file_validity(archive).where("valid").select("file")


def numbered_files(files: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``files`` with ``_file_order``, their 1-based rank in path order.

    Up to ``max_rows`` files are numbered by one small window; more are numbered
    by range partitioning with per-partition offsets, so no task ever sorts the
    whole file list.  The result is broadcast up to ``FILES_MAX_ROWS`` files, so
    that the archive itself stays where it is read.
    """
    cached = hold(files.select("file"))
    if cached.count() <= max_rows:
        # bounded by max_rows, so the single-partition window is small
        numbered = cached.select("file", F.row_number().over(Window.orderBy("file")).alias("_file_order"))
        return F.broadcast(hold(numbered))
    return small_side(number_within(cached, [], [F.col("file").asc()], name="_file_order"), FILES_MAX_ROWS)


def record_order(file_order: Column, pos: Column) -> Column:
    """Fixed-width ordering key of a record, equal in order to (file, pos).

    A fixed-width key keeps ``min_by`` in a hash aggregate; a (file, pos)
    struct key would make Spark sort every row of the aggregation instead.
    """
    span = F.lit(POSITION_SPAN).cast("decimal(20,0)")
    return (file_order.cast("decimal(18,0)") * span + pos.cast("decimal(20,0)")).cast("decimal(38,0)")


def position_bits(validity: DataFrame) -> int | None:
    """Bits that hold every position of the valid files, if a file's rank fits into the same 63-bit number; else None."""
    found = validity.where("valid").agg(F.count(F.lit(1)).alias("files"), F.max("last_pos").alias("last_pos")).first()
    bits = max(found["last_pos"] or 0, 1).bit_length()
    return bits if found["files"].bit_length() + bits <= 63 else None


def decode_records(
    archive: DataFrame, files: DataFrame | None = None, ordered: bool = False, bits: int | None = None
) -> DataFrame:
    """Typed long cells of the valid files, repeats kept (they never change a first value).

    Caption records (pos 0) are dropped; seven fields kept; sentinels decoded;
    codes parsed only when all digits.  With ``ordered``, ``_file_order`` (the
    file's rank in path order) and ``_order`` (ranking records by (file, pos))
    are added for picking the earliest value.  With ``bits`` (see ``position_bits``)
    ``_order`` is one 64-bit number, which compares much faster than a decimal.
    """
    records = archive.where(F.col("pos") > 0)
    extra = []
    if ordered and files is None:
        validity = hold(file_validity(archive))
        files, bits = numbered_files(validity.where("valid").select("file")), position_bits(validity)
    valid = files if files is not None else valid_files(archive)
    if ordered:
        records = records.join(valid if "_file_order" in valid.columns else numbered_files(valid), "file")
        rank = F.col("_file_order").cast("bigint")
        order = record_order(rank, F.col("pos")) if bits is None else F.shiftleft(rank, bits).bitwiseOR(F.col("pos"))
        extra += ["_file_order", order.alias("_order")]
    else:
        records = records.join(small_side(valid, FILES_MAX_ROWS), "file", "left_semi")
    return records.select(
        "file",
        F.col("pos").cast("bigint").alias("pos"),
        "product",
        parse_digits(F.col("D3C")).alias("entity_id"),
        F.col("D3N").alias("entity_name"),
        parse_digits(F.col("D1N")).alias("year"),
        F.col("D2C").alias("variable_code"),
        decode_value(F.col("V")).alias("value"),
        *extra,
    )


def clean_long_cells(archive: DataFrame) -> DataFrame:
    """One typed long cell per (file, pos) of every valid file; NULLs are kept."""
    # Rows with the same (file, pos) are copies; comparing whole rows hashes them, where picking one would sort.
    return decode_records(archive).distinct()


def measure_codes(variable_codes: DataFrame) -> list[tuple[str, str]]:
    """(variable_code, panel column) pairs of the lookup table, for the columns that the panel has."""
    rows = variable_codes.where(F.col("column_name").isin(*MEASURES)).select("variable_code", "column_name").distinct()
    return [(r["variable_code"], r["column_name"]) for r in rows.collect()]


def usable_cells(cells: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """Cells that can feed the panel: all keys and the value are there and the code is mapped."""
    return cells.where(
        F.col("entity_id").isNotNull()
        & F.col("entity_name").isNotNull()
        & F.col("year").isNotNull()
        & F.col("value").isNotNull()
        & F.col("variable_code").isin(*(c for c, _ in codes))
    )


def pivot_cells(cells: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """Long cells to panel rows: the earliest non-NULL value by (file, pos) per measure.

    One aggregate; ``min_by`` ignores rows whose ordering key is NULL, so each
    measure only looks at its own variable code.  The key is the cells'
    ``_order`` column when present (see ``decode_records``), else (file, pos).
    All five measure columns are always present, NULL where no value exists.
    """
    usable = usable_cells(cells, codes)
    order = F.col("_order") if "_order" in cells.columns else F.struct("file", "pos")
    by_measure = {name: code for code, name in codes}
    aggs = []
    for name in MEASURES:
        code = by_measure.get(name)
        if code is None:
            aggs.append(F.lit(None).cast("double").alias(name))
        else:
            aggs.append(F.min_by("value", F.when(F.col("variable_code") == code, order)).alias(name))
    panel = usable.groupBy(*PANEL_KEYS).agg(*aggs)
    return panel.select(*PANEL_COLUMNS)


def build_panel(archive: DataFrame, variable_codes: DataFrame) -> DataFrame:
    """Panel rows (year, entity, product, five measures) from all valid archived records."""
    return pivot_cells(decode_records(archive, ordered=True), measure_codes(variable_codes))


def audit_value_tokens(archive: DataFrame) -> DataFrame:
    """Distinct raw value texts that are not plain unsigned numbers, with cell and file counts.

    Reads records of every file, valid or not, captions excluded; repeats count.
    """
    values = archive.where((F.col("pos") > 0) & F.col("V").isNotNull() & ~is_plain_number(F.col("V")))
    return values.groupBy(F.col("V").alias("token")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.count_distinct("file").cast("bigint").alias("files"),
    )


def raw_quality_report(archive: DataFrame) -> DataFrame:
    """Per product and variable code: how raw value cells split into dash, suppressed, junk, missing."""
    records = archive.where(F.col("pos") > 0).withColumn("_class", value_class(F.col("V")))

    def count_class(name: str) -> Column:
        return F.count_if(F.col("_class") == name).cast("bigint").alias(name)

    return records.groupBy("product", F.col("D2C").alias("variable_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.count_distinct("file", "pos").cast("bigint").alias("distinct_cells"),
        count_class("dash"),
        count_class("suppressed"),
        count_class("unparseable"),
        count_class("missing"),
    )


CELL = ["product", "entity_id", "entity_name", "year", "variable_code"]


def conflicting_cells(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Cells delivered with two or more distinct values, and the value the panel keeps.

    ``cells`` are decoded long cells of an ordered decode (repeats allowed) and ``files`` its numbered files.
    The kept value is the one at the smallest (file, pos); deliveries counts
    distinct delivery dates.  The cells are dealt once by panel row, where the cells of a row lie side by side and
    pack well; few are equal, so adding them up before would only fill memory.
    """
    usable = cells.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in ("entity_id", "entity_name", "year", "value")]))
    dealt = usable.select(*CELL, "value", delivery_of(F.col("file")).alias("_delivery"), "_order", "_file_order").repartition(*PANEL_KEYS)
    per_value = dealt.groupBy(*CELL, "value", "_delivery").agg(
        F.min("_order").alias("_first"), F.min_by("_file_order", "_order").alias("_file")
    )
    per_cell = per_value.groupBy(*CELL).agg(
        F.min("value").alias("_low"), F.max("value").alias("_high"),
        F.min_by("value", "_first").alias("kept"), F.min_by("_file", "_first").alias("_file_order"),
        F.collect_set("value").alias("_values"), F.collect_set("_delivery").alias("_deliveries"),
    ).where(F.col("_low") != F.col("_high"))
    return per_cell.join(files.withColumnRenamed("file", "kept_file"), "_file_order").select(
        *CELL, "kept", "kept_file",
        F.size("_values").cast("bigint").alias("distinct_values"), F.size("_deliveries").cast("bigint").alias("deliveries"),
    )


def delivery_impact(cells: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """Per delivery and product: cells it brought, how many were new, unchanged or revised, and the ignored quantity.

    ``cells`` are decoded long cells of an ordered decode. A delivery's value for a cell is its first
    one by (file, pos); a cell's standing value is that of the first delivery, in text order, that has the cell. The
    panel keeps standing values, so a revision's change in quantity is what it ignores. Files
    without a delivery in their path are left out.
    """
    delivered = usable_cells(cells, codes).withColumn("delivery", delivery_of(F.col("file"))).where(F.col("delivery").isNotNull())
    # Dealt once by panel row; both groupings below take the cells as they lie then.
    dealt = delivered.select(*CELL, "delivery", "value", "_order").repartition(*PANEL_KEYS)
    values = dealt.groupBy(*CELL, "delivery").agg(F.min_by("value", "_order").alias("value"))
    # One short list per cell: a delivery appears in it once.
    history = values.groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct("delivery", "value"))).alias("history"))
    changes = history.select(
        "product", "variable_code", F.col("history")[0]["value"].alias("standing"), F.posexplode("history").alias("turn", "now")
    ).select("product", "variable_code", "turn", "now.delivery", (F.col("now.value") - F.col("standing")).alias("change"))
    later, revised = F.col("turn") > 0, (F.col("turn") > 0) & (F.col("change") != 0)
    quantity = F.col("variable_code").isin(*(code for code, name in codes if name == "quantity"))
    return changes.groupBy("delivery", "product").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(~later).alias("added"),
        F.count_if(later & (F.col("change") == 0)).alias("unchanged"),
        F.count_if(revised).alias("revised"),
        F.coalesce(F.sum(F.when(revised & quantity, F.col("change"))), F.lit(0.0)).alias("ignored_quantity"),
    )


def unmapped_codes(archives: list[DataFrame], variable_codes: DataFrame) -> DataFrame:
    """Variable codes in raw records that no panel column is mapped to, with where and how often they occur.

    Copies of a record within one archive count once. Codes compare exactly, so one with a trailing
    space is a code of its own; captions differ between extracts and are listed.
    """
    known = small_side(variable_codes.select(F.col("variable_code").alias("D2C")).distinct())
    unknown = [
        a.where((F.col("pos") > 0) & F.col("D2C").isNotNull())
        .join(known, "D2C", "left_anti")
        .select("file", "pos", "product", "D2C", "D2N", decode_value(F.col("V")).isNotNull().alias("has_value"))
        .distinct()
        for a in archives
    ]
    return reduce(DataFrame.unionByName, unknown).groupBy(F.col("D2C").alias("variable_code")).agg(
        F.array_sort(F.collect_set("D2N")).alias("captions"),
        F.array_sort(F.collect_set("product")).alias("products"),
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if("has_value").alias("with_value"),
    )


def entity_name_changes(panel: DataFrame) -> DataFrame:
    """Entity codes that appear under two or more exact names in the panel."""
    grouped = panel.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.sort_array(F.collect_set("entity_name")).alias("names"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("bigint").alias("panel_rows"),
    )
    return grouped.where(F.size("names") >= 2)
