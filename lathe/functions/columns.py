"""Column expressions shared by the jobs: hashing, time buckets, JSON fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Type names that schema_of_variant gives a JSON number.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- hashing


def seeded_md5(seed: int | str, key: str | Column) -> Column:
    """Lower-case hex MD5 of the text ``'{seed}:{key}'``, key in decimal."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def hash_unit(seed: int | str, key: str | Column) -> Column:
    """The first 8 hex digits of :func:`seeded_md5` as a fraction in [0, 1)."""
    head = F.substring(seeded_md5(seed, key), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(float(2**32))


# ---------------------------------------------------------------- time


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / MICROS_PER_DAY).cast("int"))


def utc_truncate(ts: str | Column, micros: int) -> Column:
    """Start of the UTC-aligned period of ``micros`` length holding ``ts``."""
    start = F.floor(F.unix_micros(col_of(ts)) / micros) * micros
    return F.timestamp_micros(start.cast("bigint"))


def utc_day_start(ts: str | Column) -> Column:
    return utc_truncate(ts, MICROS_PER_DAY)


def utc_hour_start(ts: str | Column) -> Column:
    return utc_truncate(ts, MICROS_PER_HOUR)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1e6)


# ---------------------------------------------------------------- JSON


def parsed_json(text: str | Column) -> Column:
    """The text as a VARIANT, NULL when it is NULL or not valid JSON."""
    return F.try_parse_json(col_of(text))


def json_number(v: Column) -> Column:
    """A VARIANT holding a JSON number as a double, else NULL.

    Quoted numbers, booleans, nulls, objects and arrays give NULL; whole
    numbers give their double value.
    """
    is_number = F.schema_of_variant(v).rlike(NUMERIC_VARIANT)
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def first_prediction(response: str | Column) -> Column:
    """First element of the response's ``predictions`` array, if it is a number."""
    return json_number(F.try_variant_get(parsed_json(response), "$.predictions[0]", "variant"))


def predictions_array(response: str | Column) -> Column:
    """The response's ``predictions`` array of VARIANTs; NULL when absent or not an array."""
    return F.try_variant_get(parsed_json(response), "$.predictions", "array<variant>")


def record_count(request: str | Column) -> Column:
    """Number of ``dataframe_records`` in a request, 0 when missing or malformed."""
    records = F.try_variant_get(parsed_json(request), "$.dataframe_records", "array<variant>")
    return F.when(records.isNotNull(), F.size(records)).otherwise(F.lit(0))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so aggregates and comparisons treat both as missing."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)
