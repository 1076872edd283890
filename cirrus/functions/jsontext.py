"""Compact JSON text of untyped (variant) values, as a JSON writer working
from parsed Python values produces it.

Integers keep their digits; numbers with a fraction or exponent are written
from their double value (``11.0``, ``0.0005``), taken from Spark's JSON reader
with a string target and, where that writes an exponent, in shortest form; ``null``, ``true`` and ``false`` as such. Strings are quoted with non-ASCII characters escaped as
``\\uXXXX``; Spark's JSON writer leaves them raw, so strings go through a
small Arrow UDF and every other kind stays a Spark expression.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


@F.pandas_udf(T.BooleanType())
def _is_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t is not None and _parses(t)).astype(bool)


def _parses(text: str) -> bool:
    def refuse(name: str):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=refuse)
        return True
    except (ValueError, RecursionError):
        return False


def is_json(text: Column) -> Column:
    """Whether ``text`` is valid JSON; NULL text is not.

    Spark's own parsers stop at the end of the first value, whatever follows it,
    and its variant parser refuses objects that repeat a key, which are valid.
    """
    return _is_json(text)


@F.pandas_udf(T.StringType())
def _shortest(numbers: pd.Series) -> pd.Series:
    return numbers.map(lambda n: None if n is None else repr(float(n)))


@F.pandas_udf(T.StringType())
def _quote(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else json.dumps(s))


def variant_json(v: Column, kind: Column, number_text: Column) -> Column:
    """JSON text of variant ``v`` (``kind`` from ``schema_of_variant``).

    ``number_text`` is the value as read by Spark's JSON reader into a string
    field: integers as written, fractional numbers as their double's text.
    """
    base = F.split_part(kind, F.lit("("), F.lit(1))
    is_number = base.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
    is_string = kind == "STRING"
    exponent = is_number & number_text.contains("E")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(exponent, _shortest(F.when(exponent, number_text)))
        .when(is_number, number_text)
        .when(is_string, _quote(F.when(is_string, F.try_variant_get(v, "$", "string"))))
        .otherwise(F.to_json(v))
    )
