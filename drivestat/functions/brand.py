"""Brand of a drive from its model text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivestat.schemas import BRAND_RULES, DEFAULT_BRAND


def brand_of(
    model: Column | str,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> Column:
    """Brand given by the first rule whose prefix starts ``model``.

    Matching compares code points exactly: no trimming and no case folding, so
    ``'st4000'`` and ``' ST4000'`` fall to ``default``. A NULL model also gives
    ``default``; the brand is never NULL. The rules fold into one ``CASE``
    expression that Catalyst evaluates in generated code.
    """
    model_col = F.col(model) if isinstance(model, str) else model
    branch = None
    for prefix, brand in rules:
        test = F.coalesce(model_col.startswith(prefix), F.lit(False))
        branch = F.when(test, brand) if branch is None else branch.when(test, brand)
    if branch is None:
        return F.lit(default)
    return branch.otherwise(default)
