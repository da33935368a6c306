"""Binding expensive per-row values to columns that Catalyst keeps as such.

The relay's rules are written as column expressions that refer to their
input several times (a rounding step reads its argument a dozen times).
When such an expression's input is itself a JSON parse, Catalyst's
project collapsing and predicate pushdown would substitute the parse into
every reference, and into filters where no common-subexpression
elimination applies.  :func:`bind` evaluates a set of expressions once per
row through a one-row ``inline`` generator: later operators see plain
attributes, filters on them stay above the generator, and filters on the
input columns still reach the scan.  The generator is code-generated and
adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    if not columns:
        return df
    fields = [c.alias(name) for name, c in columns.items()]
    keep = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
