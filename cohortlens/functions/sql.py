"""Helpers for building Spark SQL expression strings.

Projections in this library have dozens of columns. As a SQL string, each reaches Catalyst in one
call instead of one call per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

DECIMAL_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"


def double(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format ``value`` as an escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` exactly matches one of ``choices``. Null input returns null."""
    return f"{value} IN ({', '.join(map(text, choices))})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = double(low), double(high)
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def normal_cdf(z: str) -> str:
    """Approximate the standard normal CDF to about 1e-15 using Marsaglia's (2004) series."""
    z = f"({clamp(z, -8.5, 8.5)})"
    series = f"aggregate(sequence(150, 1), 1D, (tail, k) -> 1D + tail * {z} * {z} / (2 * k + 1))"
    return f"least(1D, greatest(0D, 0.5D + {z} * {series} * exp(-{z} * {z} / 2) / sqrt(2 * pi())))"


def parse_decimal(expr: str) -> str:
    """Parse a decimal string such as `` -7.5``. Anything else, including exponents, is null."""
    anchored_pattern = text(rf"\A{DECIMAL_PATTERN}\z")
    return (
        f"CASE WHEN {expr} RLIKE {anchored_pattern} THEN try_cast({expr} AS double) END"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, 86400000000)) div 86400000000))"


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression so Catalyst cannot inline it into later filters or lambdas."""
    return f"explode(array({expr}))"
