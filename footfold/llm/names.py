"""Keeps the columns of an input apart from the helper columns of an operator."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_underscored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` take tables whose column names begin with an underscore, as its own helper columns do.

    Such columns have other names while the operator runs, and their own again in
    its result. Those that an argument names stay as they are.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args: object, **named: object) -> DataFrame:
        used = {name for value in (*args, *named.values()) for name in (value if isinstance(value, tuple) else (value,)) if isinstance(name, str)}
        prefix = "own"
        while any(c.lower().startswith(f"{prefix}_") for c in docs.columns):
            prefix += "n"
        hidden = {c: f"{prefix}{c}" for c in docs.columns if c.startswith("_") and c not in used}
        if not hidden:
            return operator(docs, *args, **named)
        return operator(docs.withColumnsRenamed(hidden), *args, **named).withColumnsRenamed({new: old for old, new in hidden.items()})

    return run
