"""Evaluating expensive per-row expressions exactly once.

Catalyst inlines a projected expression wherever a later filter or
projection uses it, and it prunes ``from_json`` to one parse per referenced
field. For a payload whose parse result feeds a dozen checks, that means a
dozen parses per row. Subexpression elimination does not help inside long
``CASE WHEN`` chains, whose later branches are evaluated conditionally.

Generating the values through ``inline(array(struct(...)))`` computes them
once per row: a generator's output is a real column, so filters above it stay
above it and projections read the column instead of re-evaluating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus the named columns, each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
