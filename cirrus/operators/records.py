"""Poll decode: self-describing JSON logger responses to records.

A response looks like ``{"head": {"fields": [{"name": ...}, ...]}, "data":
[{"time": ..., "no": ..., "vals": [...]}, ...]}``. The record is ``data[0]``
by position (later records are ignored); its values pair with the header's
field names by position, stopping at the shorter list, and a repeated name
keeps its later value. Values stay untyped (Spark ``variant``), so numbers,
the string ``"NAN"`` and nulls survive as the logger sent them.

Decoding uses ``from_json`` with variant-typed values and ``try_parse_json``:
a malformed or oddly shaped response becomes an error row (``bad_json`` or
``bad_shape``) instead of failing the job. All of it is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus import schemas
from cirrus.functions.jsontext import is_json, variant_json
from cirrus.functions.meteo import dewpoint
from cirrus.functions.numbers import parse_float

BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"


def zip_names_values(names: Column, values: Column, value_type: str = "variant") -> Column:
    """Map of names to values by position, up to the shorter list; later names win.

    ``arrays_zip`` pairs the two lists once; the fold then adds each pair
    after removing any earlier entry of the same name, so its lambda reads
    only its own arguments.
    """
    n = F.least(F.size(names), F.size(values))
    pairs = F.arrays_zip(F.slice(names, 1, n).alias("k"), F.slice(values, 1, n).alias("v"))
    empty = F.create_map().cast(f"map<string,{value_type}>")
    return F.aggregate(
        pairs,
        empty,
        lambda acc, p: F.map_concat(F.map_filter(acc, lambda k, _: k != p["k"]), F.create_map(p["k"], p["v"])),
    )


# Shape of a logger response. ``time`` and ``no`` are variants so that a
# missing key (SQL NULL) stays apart from a JSON null; ``vals`` keeps each
# value's JSON type.
RESPONSE_SCHEMA = (
    "head struct<fields: array<struct<name: string>>>, "
    "data array<struct<time: variant, no: variant, vals: array<variant>>>"
)


TEXT_SCHEMA = "data array<struct<vals: array<string>>>"


def decode_responses(responses: DataFrame, body: str = "body", with_text: bool = False) -> DataFrame:
    """Decode responses into ``status, error_code, timestamp, no, data``.

    With ``with_text`` a ``data_text`` map is added: the same names with each
    value as JSON number text (integers as written, fractions from their
    double) or the bare string.

    Other input columns pass through unchanged. ``from_json`` parses each
    body once into a typed struct; validity of the JSON text itself is
    checked separately so that malformed text (``bad_json``) and valid JSON
    of the wrong shape (``bad_shape``) stay apart.
    """
    # The parse sits in a generator so that later expressions read its output
    # column instead of having the parse folded into them (and into lambdas).
    parsed = responses.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.from_json(F.col(body), RESPONSE_SCHEMA).alias("__p"),
                    (~is_json(F.col(body))).alias("__bad_json"),
                    (
                        F.get(F.from_json(F.col(body), TEXT_SCHEMA)["data"], 0)["vals"]
                        if with_text
                        else F.lit(None).cast("array<string>")
                    ).alias("__texts"),
                )
            )
        ),
    )
    staged = parsed.select(
        "*",
        F.col("__p.head.fields.name").alias("__names"),
        F.get(F.col("__p.data"), 0).alias("__rec"),
    )
    rec = F.col("__rec")
    good_shape = (
        F.col("__p.head.fields").isNotNull()
        & F.forall(F.col("__names"), lambda n: n.isNotNull())
        & rec.isNotNull()
        & rec["time"].isNotNull()
        & rec["no"].isNotNull()
        & rec["vals"].isNotNull()
    )
    ok = ~F.col("__bad_json") & F.coalesce(good_shape, F.lit(False))
    error = F.when(F.col("__bad_json"), F.lit(BAD_JSON)).when(~ok, F.lit(BAD_SHAPE))
    extra = (
        [F.when(ok, zip_names_values(F.col("__names"), F.col("__texts"), "string")).alias("data_text")]
        if with_text
        else []
    )
    return staged.select(
        *[F.col(c) for c in responses.columns],
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        error.alias("error_code"),
        F.when(ok, F.try_variant_get(rec["time"], "$", "string")).alias("timestamp"),
        F.when(ok, F.try_variant_get(rec["no"], "$", "bigint")).alias("no"),
        F.when(ok, zip_names_values(F.col("__names"), rec["vals"])).alias("data"),
        *extra,
    )


_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _variant_double(v: Column, kind: Column) -> Column:
    is_number = F.split_part(kind, F.lit("("), F.lit(1)).isin(*_NUMBER_KINDS)
    return F.when(is_number, F.try_variant_get(v, "$", "double")).when(
        kind == "STRING", parse_float(F.try_variant_get(v, "$", "string"))
    )


def variant_to_double(v: Column) -> Column:
    """A JSON number as double, or a string that is a Python float literal; else NULL."""
    return _variant_double(v, F.schema_of_variant(v))


def values_long(records: DataFrame) -> DataFrame:
    """One row per (record, name) with the value as compact JSON text and as a double.

    ``records`` come from :func:`decode_responses` with ``with_text``.
    """
    pairs = records.select(
        "response_id", "station_id", "data_text", F.explode("data").alias("name", "value")
    )
    typed = pairs.select(
        "*",
        F.schema_of_variant(F.col("value")).alias("__kind"),
        F.try_element_at(F.col("data_text"), F.col("name")).alias("__text"),
    )
    return typed.select(
        "response_id",
        "station_id",
        "name",
        variant_json(F.col("value"), F.col("__kind"), F.col("__text")).alias("value_json"),
        _variant_double(F.col("value"), F.col("__kind")).alias("value_double"),
    )


def as_observations(records: DataFrame, mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> DataFrame:
    """Typed observation columns from decoded records (logger key names, exact case)."""
    measures = []
    for key, column in mapping:
        measures.append(variant_to_double(F.try_element_at(F.col("data"), F.lit(key))).alias(column))
    staged = records.select(
        "station_id",
        "no",
        "response_id",
        F.col("timestamp").try_cast("timestamp_ntz").alias("record_time"),
        *measures,
    )
    return staged.select(
        "station_id",
        "no",
        *[F.col(c) for c in schemas.MEASURES],
        dewpoint(F.col("vp")).alias("dewpoint_temp"),
        "record_time",
        "response_id",
    )
