"""Strict number parsing as Spark column expressions.

Loggers send numbers as text. A value is accepted exactly when it is a Python
``float()`` literal: optional outer white space, sign, decimal digits of any
script, ``_`` between digits, an exponent, or ``nan``/``inf``/``infinity`` in
any case. Spark's own cast is both looser (``1d``, ``0x1p3``) and stricter
(``1_000``, ``-nan``), so the grammar is checked first and the cast only runs
on text that passed.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, functions as F

from cirrus.functions.text import py_strip


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and the ASCII digit of the same value."""
    src = [chr(cp) for cp in range(sys.maxunicode + 1) if unicodedata.decimal(chr(cp), None) is not None]
    src = [c for c in src if not ("0" <= c <= "9")]
    return "".join(src), "".join(str(unicodedata.decimal(c)) for c in src)


_DIGITS_FROM, _DIGITS_TO = _decimal_digits()

# Possessive, so that a literal of any length is matched without recursion.
_DIGITS = r"\d++(?:_\d++)*+"
# Python float literal after strip and lower-casing, ASCII digits only.
FLOAT_LITERAL = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
    r"|inf|infinity|nan)$"
)


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by their ASCII equivalents."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def normalized_literal(text: Column) -> Column:
    """Stripped, lower-cased, ASCII-digit form of ``text`` (NULL stays NULL)."""
    return F.lower(py_strip(ascii_digits(text)))


def is_float_literal(text: Column) -> Column:
    """True when ``text`` is a Python float literal; NULL input gives NULL."""
    return normalized_literal(text).rlike(FLOAT_LITERAL)


def parse_normalized(norm: Column) -> Column:
    """The double denoted by an already normalised literal (see :func:`normalized_literal`)."""
    unsigned = F.regexp_replace(norm, r"^[+-]", "")
    negative = norm.startswith("-")
    return (
        F.when(~norm.rlike(FLOAT_LITERAL), F.lit(None).cast("double"))
        .when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.regexp_replace(norm, "_", "").cast("double"))
    )


def parse_float(text: Column) -> Column:
    """The double a Python float literal denotes; NULL for anything else."""
    return parse_normalized(normalized_literal(text))
