"""Shared SQL expression builders and a helper that converts expressions to DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelspark.domain import LEVEL_THRESHOLDS, NETWORKS, REGIONS

Scalar = str | int | float | bool


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg`` from SQL expressions keyed by alias."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def let(body: str, **bindings: str) -> str:
    """Bind named values in ``body``, evaluating each once however often it is referenced."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def array_of(values: Iterable[Scalar]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed: Iterable[Scalar]) -> str:
    """Check whether the value is one of the allowed constants."""
    return f"({value} IN ({', '.join(map(literal, allowed))}))"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR."""
    return "(" + " OR ".join(conditions) + ")"


def any_out_of_range(columns: Iterable[str], low: float, high: float) -> str:
    """Check whether any column is outside the inclusive range ``[low, high]``."""
    return any_of(
        f"{name} < {literal(low)} OR {name} > {literal(high)}" for name in columns
    )


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"


def percent(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator``. Multiplying first makes 3 of 5 exactly 60."""
    return ratio(f"100D * ({numerator})", denominator)


def is_close(value: str, target: str, abs_tol: float, rel_tol: float) -> str:
    """Check whether the value is within ``abs_tol + rel_tol * abs(target)`` of the target."""
    return f"(abs({value} - {target}) <= {literal(abs_tol)} + {literal(rel_tol)} * abs({target}))"


def log_scale(value: str) -> str:
    """Apply ``log1p``, clipping negative values to 0 and preserving nulls."""
    return f"log1p(IF({value} < 0, 0, {value}))"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def rounded_difference(left: str, right: str, scale: int) -> str:
    """Subtract published figures using decimal arithmetic and round half to even."""
    decimal_diff = (
        f"try_cast({left} AS DECIMAL(37, 18)) - try_cast({right} AS DECIMAL(37, 18))"
    )
    return f"coalesce(double(bround({decimal_diff}, {scale})), {left} - {right})"


def label(code: str, labels: Mapping[Scalar, Scalar]) -> str:
    """Map a code to its label, or to null if the code is unknown."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in labels.items()
    )
    return f"CASE {code} {branches} END"


def bin_by_lower_bound(value: str, lower_bounds: Mapping[Scalar, float]) -> str:
    """Return the bin with the highest lower bound that is less than or equal to the value."""
    sorted_bins = sorted(lower_bounds.items(), key=lambda item: -item[1])
    branches = (
        f"WHEN {value} >= {literal(bound)} THEN {literal(name)}"
        for name, bound in sorted_bins
    )
    return f"CASE {' '.join(branches)} END"


def bin_by_upper_bound(value: str, upper_bounds: Mapping[Scalar, float]) -> str:
    """Return the bin with the lowest upper bound that is greater than or equal to the value."""
    sorted_bins = sorted(upper_bounds.items(), key=lambda item: item[1])
    branches = (
        f"WHEN {value} <= {literal(bound)} THEN {literal(name)}"
        for name, bound in sorted_bins
    )
    return f"CASE {' '.join(branches)} END"


def literacy_level(rate: str) -> str:
    """Bin a literacy rate into a level from 0 to 5."""
    return bin_by_upper_bound(rate, dict(enumerate((*LEVEL_THRESHOLDS, float("inf")))))


def region(state_code: str = "id_uf") -> str:
    """Map a state code to its region, or to null if no region matches."""
    return label(f"{state_code} DIV 10", REGIONS)


def network_name(code: str = "dependencia_administrativa") -> str:
    """Map a school network code to its name."""
    return label(code, NETWORKS)


def state_of(municipality_code: str = "id_municipio") -> str:
    """Extract the state code from the first two digits of a municipality code."""
    return f"try_cast(left({municipality_code}, 2) AS BIGINT)"


def seeded_hash(seed: int, *columns: str) -> str:
    """Return a pseudorandom 64-bit hash of the seed and the given columns.

    Unlike ``rand``, it is deterministic regardless of row order, partitioning and task retries.
    """
    return f"xxhash64({seed}L, {', '.join(columns)})"


def uniform(seed: int, *columns: str) -> str:
    """Scale the row's ``seeded_hash`` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({seeded_hash(seed, *columns)}, 12) + 0.5D) / {2**52})"
