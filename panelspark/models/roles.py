"""Modelling roles of the analytic base table's columns, inferred from their names.

Columns from a new source use the 'ctx_' prefix and become features without explicit registration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from panelspark.errors import SchemaError
from panelspark.plans.context import NETWORK

TARGETS = ("label_proficiencia", "label_alfabetizado")
# Integer columns that hold category codes rather than quantities.
CATEGORICAL = (NETWORK, "ctx_inep_mun_nivel_alfabetizacao_lag1")


@dataclass(frozen=True)
class ColumnRoles:
    """Columns grouped into mutually exclusive roles.

    The literacy label is derived from the score, so the unused target is excluded to avoid leakage.
    """

    target: str
    barred: Sequence[str]
    numeric: Sequence[str]
    categorical: Sequence[str]
    identifiers: Sequence[str]


def assign_column_roles(
    columns: Sequence[str], target: str, year_as_feature: bool = False
) -> ColumnRoles:
    """Assign each column a role for one of the two targets.

    The year is not a feature by default because it is a proxy for which sources are missing.
    """
    if target not in TARGETS:
        raise ValueError(f"the target must be one of {', '.join(TARGETS)}")
    if missing := [name for name in (target, *CATEGORICAL) if name not in columns]:
        raise SchemaError(f"the analytic base lacks the columns {', '.join(missing)}")
    excluded = [
        name for name in columns if name.startswith("label_") and name != target
    ]
    numeric = sorted(
        name
        for name in set(columns) - set(CATEGORICAL)
        if name.startswith("ctx_") or (year_as_feature and name == "ano")
    )
    assigned = {target, *excluded, *numeric, *CATEGORICAL}
    return ColumnRoles(
        target,
        excluded,
        numeric,
        CATEGORICAL,
        [c for c in columns if c not in assigned],
    )
