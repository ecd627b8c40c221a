"""Weather category rules over free-text conditions such as 'Rain, Overcast'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def categorize(text: Column, rules, default: str) -> Column:
    """First rule whose keyword occurs in the lower-cased text, else ``default``.

    NULL text matches no rule and gets ``default``.
    """
    lowered = F.lower(text)
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def resolve_category(category: Column, text: Column, rules, clear_label: str, unknown: str) -> Column:
    """Keep an existing category; otherwise apply the keyword rules to the
    text, then an exact match on the clear label, then ``unknown``."""
    lowered = F.lower(text)
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    exact = text == F.lit(clear_label)
    expr = F.when(exact, F.lit(clear_label)) if expr is None else expr.when(exact, F.lit(clear_label))
    return F.coalesce(category, expr.otherwise(F.lit(unknown)))
