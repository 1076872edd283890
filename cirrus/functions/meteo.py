"""Meteorological formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Magnus coefficients over water used by the ingest: saturation vapour
# pressure 6.112 hPa at 0 degC, b = 17.67, c = 243.5 degC.
MAGNUS_E0 = 6.112
MAGNUS_B = 17.67
MAGNUS_C = 243.5


def is_finite(col: Column) -> Column:
    """True for values that are neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def is_value(col: Column) -> Column:
    """True for values that are neither NULL nor NaN (infinities count)."""
    return col.isNotNull() & ~F.isnan(col)


def non_nan(col: Column) -> Column:
    """``col`` with NaN turned into NULL, so aggregates skip it."""
    return F.when(~F.isnan(col), col)


def finite_or_null(col: Column) -> Column:
    """``col`` when finite, else NULL."""
    return F.when(is_finite(col), col)


def dewpoint(vp: Column) -> Column:
    """Dew point in degC from vapour pressure in hPa by the inverse Magnus formula.

    ``g = ln(vp / 6.112)`` and the result is ``243.5 * g / (17.67 - g)``,
    unrounded. NULL vapour pressure gives NULL; ``vp <= 0``, NaN or +inf give
    NaN; ``g`` of exactly 17.67 gives +inf. Only vapour pressure is used.
    """
    nan = F.lit(float("nan"))
    safe_vp = F.when(vp > 0, vp)
    g = F.log(safe_vp / F.lit(MAGNUS_E0))
    denom = F.lit(MAGNUS_B) - g
    return (
        F.when(vp.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(vp) | (vp <= 0) | (vp == F.lit(float("inf"))), nan)
        .when(denom == 0, F.lit(float("inf")))
        .otherwise(F.lit(MAGNUS_C) * g / denom)
    )


def relative_humidity(temperature: Column, vp: Column) -> Column:
    """Relative humidity in percent from air temperature (degC) and vapour pressure (hPa)."""
    saturation = F.lit(MAGNUS_E0) * F.exp(F.lit(MAGNUS_B) * temperature / (temperature + F.lit(MAGNUS_C)))
    return F.lit(100.0) * vp / saturation
