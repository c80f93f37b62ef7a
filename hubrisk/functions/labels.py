"""Labels: risk grades and the display names of airports and carriers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hubrisk import rules as R


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_class(gap, critical_below: float = 60, medium_below: float = 90) -> Column:
    """Grade a connection gap in minutes: critical, then medium, else safe.

    NULL falls through to safe, as in a plain CASE; the band filter removes
    NULL gaps before this is applied.
    """
    gap = _col(gap)
    return (
        F.when(gap < critical_below, F.lit(R.RISK_CRITICAL))
        .when(gap < medium_below, F.lit(R.RISK_MEDIUM))
        .otherwise(F.lit(R.RISK_SAFE))
    )


def readme_risk_class(gap) -> Column:
    """The published description's grading: medium from 60 to 120 minutes inclusive."""
    gap = _col(gap)
    return (
        F.when(gap < 60, F.lit(R.RISK_CRITICAL))
        .when(gap <= 120, F.lit(R.RISK_MEDIUM))
        .otherwise(F.lit(R.RISK_SAFE))
    )


def lookup(code, table: Mapping[str, str], default) -> Column:
    """Exact-text lookup of ``code`` in ``table`` as a CASE chain; misses give ``default``."""
    code = _col(code)
    default = default if isinstance(default, Column) else F.lit(default)
    expr = None
    for key, value in table.items():
        expr = (F.when if expr is None else expr.when)(code == key, F.lit(value))
    return default if expr is None else expr.otherwise(default)


def airport_name(code, names: Mapping[str, str] = R.AIRPORT_NAMES) -> Column:
    """Display name of an airport code; unknown or NULL codes give 'Outros'."""
    return lookup(code, names, R.OTHER_AIRPORT)


def airport_city(code, cities: Mapping[str, str] = R.AIRPORT_CITIES) -> Column:
    """City of an airport code; unknown or NULL codes give 'Interior/Outros'."""
    return lookup(code, cities, R.OTHER_CITY)


def carrier_name(code, names: Mapping[str, str] = R.CARRIER_NAMES, prefix: str = R.CARRIER_PREFIX) -> Column:
    """Display name of a carrier code; other codes give the prefix plus the code, NULL gives NULL."""
    code = _col(code)
    return lookup(code, names, F.concat(F.lit(prefix), code))
