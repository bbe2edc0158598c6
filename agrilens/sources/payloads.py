"""Landed response files: audit them and explode them into archive records.

A landed file is one row whose ``body`` is the whole JSON text of a response.
Copies of a file are identical rows, so they are folded by a hash aggregate
keyed by the whole row (partial on every map task, no text in an aggregation
buffer).  Each distinct file is then parsed once: the audit reads the parsed
array with higher-order functions, and the status test sits inside the
generator that explodes the records, so no filter repeats the parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.constants import RAW_KEYS, REQUIRED_KEYS

RECORD_TYPE = "map<string,string>"
#: JSON as the standard has it: by default the parser also takes single quotes.
STRICT = {"allowSingleQuotes": "false"}

STATUS_OK = "ok"


def json_array(body: Column, element: str) -> Column:
    """The elements of a JSON array as type ``element``; NULL if the whole text isn't exactly one array of them.

    The parser stops after the first value, so text behind an array would go unseen. Inside another
    pair of brackets it makes the whole thing invalid or a second array.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<array<{element}>>", STRICT)
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))


def mixed_records(body: Column) -> Column:
    """Records of an array that holds other things than objects: a map for each object, NULL for anything else.

    Read as text, a string that holds the text of an object looks like an object, so each element's own type decides.
    """
    types = F.transform(
        F.try_variant_get(F.try_parse_json(body), "$", "array<variant>"), lambda e: F.schema_of_variant(e)
    )
    return F.zip_with(
        json_array(body, "string"), F.coalesce(types, F.array().cast("array<string>")),
        lambda e, kind: F.when(F.coalesce(kind, F.lit("OBJECT")).startswith("OBJECT"), F.from_json(e, RECORD_TYPE, STRICT)),
    )


def landed_files(payloads: DataFrame) -> DataFrame:
    """One row per distinct landed file, with its copies, first landing and parsed records.

    ``records`` holds a map for each element of the body's JSON array that is an object and NULL for any other; it
    is NULL when the body is missing or isn't a JSON array.
    """
    per_file = payloads.groupBy("file", "product", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("landed_at")
    )
    parsed = per_file.withColumn("objects", json_array(F.col("body"), RECORD_TYPE))
    return parsed.select(
        "file", "product", "landed_at", "copies", F.col("body").isNull().alias("body_missing"),
        F.when(F.col("objects").isNotNull(), F.col("objects")).otherwise(mixed_records(F.col("body"))).alias("records"),
    )


def _has_key(key: str) -> Column:
    return F.exists("records", lambda m: F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False)))


def payload_status() -> Column:
    """First rule that applies to a landed file: missing, malformed, empty, invalid, else ok."""
    return (
        F.when(F.col("body_missing"), F.lit("missing"))
        .when(F.col("records").isNull(), F.lit("malformed"))
        .when(F.size("records") == 0, F.lit("empty"))
        .when(~reduce(Column.__and__, map(_has_key, REQUIRED_KEYS)), F.lit("invalid"))
        .otherwise(F.lit(STATUS_OK))
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Classify every landed file as ok, missing, malformed, empty or invalid.

    Only 'ok' files may feed the panel; the rest are reported instead of
    aborting the run.
    """
    return landed_files(payloads).select(
        "file",
        "product",
        "landed_at",
        F.col("copies").cast("bigint").alias("copies"),
        F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records"),
        payload_status().alias("status"),
    )


def _explode_records(files: DataFrame, records: Column) -> DataFrame:
    """Archive-layout rows of ``records``; a NULL array gives no rows."""
    exploded = files.select("file", "product", F.posexplode(records).alias("pos", "record"))
    return exploded.select(
        "file",
        F.col("pos").cast("bigint").alias("pos"),
        "product",
        *[F.try_element_at("record", F.lit(k)).alias(k) for k in RAW_KEYS],
    )


def archive_payloads(payloads: DataFrame) -> DataFrame:
    """Explode every landed JSON array of objects into archive records, caption record included.

    Output has the raw-archive layout (file, pos, product and the 13 raw keys
    as untouched text; an absent key is NULL). All other bodies give no rows; a
    file that landed twice is archived once.
    """
    objects = F.forall("records", lambda m: m.isNotNull())
    # The test sits in the generator's argument: as a filter, Spark would repeat the parse for it.
    return _explode_records(landed_files(payloads), F.when(objects, F.col("records")))


def ok_payload_records(payloads: DataFrame) -> DataFrame:
    """Archive records of the landed files whose audit status is 'ok' only."""
    return _explode_records(landed_files(payloads), F.when(payload_status() == STATUS_OK, F.col("records")))
