"""Broker message payloads: bytes -> text -> validated ride fields.

A payload is decoded as UTF-8, each byte outside a valid sequence becoming
U+FFFD.  A ride message is valid when it is a JSON object holding the keys
``ride_id``, ``latitude`` and ``longitude`` (case-sensitive), none of them
null; ``ride_id`` is a string, number or boolean and is kept as its text;
the coordinates are JSON numbers or strings holding decimal numbers.  Other
keys are ignored.  Invalid messages get the first reason that applies:
``not_json``, ``not_object``, ``missing_field``, ``bad_type``.

Each payload is parsed once, by Spark's strict JSON parser, into a VARIANT;
the steps below are separate projections over named columns, so the parse
and the member lookups are computed once per message rather than once per
use (Spark keeps an expensive expression from being inlined into several
places of the next projection).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestage.functions.fields import DECIMAL_NUMBER

RIDE_FIELDS = ("ride_id", "latitude", "longitude")
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
SCALAR_VARIANT = r"^(STRING|BOOLEAN|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
# A parsed JSON text is an object exactly when its first non-blank character is '{'.
OBJECT_TEXT = r"^[ \t\r\n]*\{"
FRACTIONAL_VARIANT = r"^(FLOAT|DOUBLE|DECIMAL\(.*\))$"
# A "ride_id" member with a JSON number value, capturing the number as written.
RIDE_ID_NUMBER = r'"ride_id"[ \t\r\n]*:[ \t\r\n]*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'

ISO_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _number_as_written(text: Column, parsed: Column) -> Column:
    """The ride_id number exactly as the payload writes it ('1.50', '1E7').

    The parser normalizes fractional numbers, so the token is taken from the
    text: the first "ride_id" number whose value equals the parsed top-level
    one (a nested "ride_id" with another value is skipped).
    """
    candidates = F.regexp_extract_all(text, F.lit(RIDE_ID_NUMBER), 1)
    value = F.try_variant_get(parsed, "$", "double")
    return F.get(F.filter(candidates, lambda t: t.try_cast("double") == value), 0)


def event_time(timestamp: str, publish_time: str) -> Column:
    """When a device saw what it reports: its ISO-8601 timestamp text, or the publish time
    where that isn't a full date and time with an offset."""
    full = F.col(timestamp).rlike(ISO_TIMESTAMP)
    return F.coalesce(F.when(full, F.try_to_timestamp(timestamp)), F.col(publish_time))


def payload_text(data: Column) -> Column:
    """Payload bytes as text; invalid bytes become U+FFFD, empty stays ''."""
    return F.make_valid_utf8(data.cast("string"))


def _parse(df: DataFrame, text: str) -> DataFrame:
    """Add ``_v``, the one JSON value that a text holds; NULL if it holds anything else.

    Spark's parser stops after the first complete value, so the text is parsed as the
    first of two elements, and the second must follow it.  Of repeated keys the last
    counts; Spark reads that setting from the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"end"]')))
    # All elements at once: looking up one that isn't there is slow.
    elements = df.withColumn("_elements", F.try_variant_get(both, "$", "array<variant>"))
    at = lambda k: F.get(F.col("_elements"), k)
    alone = (F.size("_elements") == 2) & (F.try_variant_get(at(1), "$", "string") == "end")
    return elements.select(*df.columns, F.when(alone, at(0)).alias("_v"))


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def with_ride_fields(df: DataFrame, text: str = "value", extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ride_id, latitude, longitude and reason (NULL when valid) to ``df``.

    The three values are set only for valid messages.  Each key in ``extra``
    adds a column of that name holding the key's top-level string member
    (else NULL), read from the same parse.
    """
    keep = df.columns
    parsed = _parse(df, text)
    extras = [F.try_variant_get(F.col("_v"), f"$.{k}", "string").alias(k) for k in extra]
    members = parsed.select(
        *keep, F.col("_v").isNull().alias("_not_json"),
        F.col(text).rlike(OBJECT_TEXT).alias("_object"),
        *[_member(F.col("_v"), k).alias(f"_{k}") for k in RIDE_FIELDS], *extras)
    keep = keep + list(extra)
    typed = members.select(
        *keep, "_not_json", "_object", *[f"_{k}" for k in RIDE_FIELDS],
        *[F.schema_of_variant(F.col(f"_{k}")).alias(f"_{k}_type") for k in RIDE_FIELDS],
        F.try_variant_get(F.col("_ride_id"), "$", "string").alias("_ride_id_text"))

    def coordinate_ok(k: str) -> Column:
        # Only texts are read as text: turning numbers into text is slow.
        t, written = F.col(f"_{k}_type"), F.try_variant_get(F.col(f"_{k}"), "$", "string")
        return t.rlike(NUMERIC_VARIANT) | ((t == "STRING") & written.rlike(DECIMAL_NUMBER))

    present = _present(F.col("_ride_id")) & _present(F.col("_latitude")) & _present(F.col("_longitude"))
    reason = (F.when(F.col("_not_json"), F.lit("not_json"))
              .when(~F.col("_object"), F.lit("not_object"))
              .when(~present, F.lit("missing_field"))
              .when(~(F.col("_ride_id_type").rlike(SCALAR_VARIANT) & coordinate_ok("latitude")
                      & coordinate_ok("longitude")), F.lit("bad_type")))
    decided = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    # The parser reads -0 as 0 too.
    written = F.when(F.col("_ride_id_type").rlike(FRACTIONAL_VARIANT)
                     | ((F.col("_ride_id_type") != "STRING") & (F.col("_ride_id_text") == "0")),
                     F.coalesce(_number_as_written(F.col(text), F.col("_ride_id")),
                                F.col("_ride_id_text"))).otherwise(F.col("_ride_id_text"))
    return decided.select(
        *keep,
        F.when(valid, written).alias("ride_id"),
        F.when(valid, F.try_variant_get(F.col("_latitude"), "$", "double")).alias("latitude"),
        F.when(valid, F.try_variant_get(F.col("_longitude"), "$", "double")).alias("longitude"),
        "reason")


def with_string_member(df: DataFrame, key: str, out: str, text: str = "value") -> DataFrame:
    """Add the text of a top-level string member of a JSON object (else NULL)."""
    keep = df.columns
    parsed = _parse(df, text)
    member = parsed.select(*keep, F.col(text).rlike(OBJECT_TEXT).alias("_object"),
                           _member(F.col("_v"), key).alias("_m"))
    return member.select(*keep, F.when(
        F.col("_object") & (F.schema_of_variant(F.col("_m")) == "STRING"),
        F.try_variant_get(F.col("_m"), "$", "string")).alias(out))


def rows_where(df: DataFrame, flag: Column) -> DataFrame:
    """The rows of ``df`` for which ``flag`` holds.

    Written as a generator (each row yields itself or nothing) rather than a
    filter: Spark pushes a filter below the projections it tests, inlining
    them, which would parse every payload again inside the filter.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.filter(F.array(row), lambda _: flag)))
