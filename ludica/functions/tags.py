"""Expressions over tag lists (mechanics, themes, credits) stored as array<string>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludica.functions.text import strip_ws

# Placeholder the credit files use for a game without a known designer or publisher.
UNCREDITED = "(Uncredited)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def array_count(col: Column | str) -> Column:
    """Number of elements, repeats and empty strings included; 0 for a null array."""
    return F.coalesce(F.array_size(_col(col)), F.lit(0))


def clean_tags(col: Column | str, drop: tuple[str, ...] = ()) -> Column:
    """Trimmed, non-empty, distinct elements in first-seen order; [] for a null array."""
    trimmed = F.transform(F.coalesce(_col(col), F.array().cast("array<string>")), lambda x: strip_ws(x))
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != ""))
    if drop:
        dropped = F.array(*[F.lit(v) for v in drop])
        kept = F.filter(kept, lambda x: ~F.array_contains(dropped, x))
    return F.array_distinct(kept)


def nonempty_or(col: Column | str, other: Column | str) -> Column:
    """The array when it has elements, else the fallback array (or [])."""
    c = _col(col)
    return F.when(array_count(c) > 0, c).otherwise(
        F.coalesce(_col(other), F.array().cast("array<string>"))
    )


def or_empty(col: Column | str) -> Column:
    return F.coalesce(_col(col), F.array().cast("array<string>"))


def pairs_within(col: Column | str) -> Column:
    """Every unordered pair (a, b) with a < b of an array of distinct strings, as array<struct<a, b>>.

    The pairs come from one row's own (small, vocabulary-bounded) tag set; nothing is paired across rows.
    """
    s = F.array_sort(_col(col))
    return F.flatten(
        F.transform(
            s,
            lambda a, i: F.transform(
                F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
