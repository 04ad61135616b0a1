"""Lenient number reading for text cells exported by spreadsheets and scripts.

A cell counts as a number when, after trimming white space, it is a decimal or exponent number or a
0x / 0o / 0b integer; a cell holding only white space reads as 0. 'NaN', 'Infinity', '1,000' and '3D'
are not numbers. This is the rule the catalogue's CSV exports were typed with, so every importer
shares it. Everything is a native Column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.functions.text import sql_literal, sql_strip_ws, strip_ws

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# 0x / 0o / 0b integers: the second character names the base.
PREFIXED_PATTERN = r"^0([xX][0-9a-fA-F]+|[oO][0-7]+|[bB][01]+)$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


DIGITS = "0123456789abcdef"


def _prefixed_value(t: Column, base: Column) -> Column:
    """Value of the digits after a two-letter prefix; any number of them, so nothing overflows."""
    digits = F.split(F.lower(F.substr(t, F.lit(3))), "")
    digit = lambda c: F.instr(F.lit(DIGITS), c) - 1
    return F.aggregate(digits, F.lit(0.0), lambda n, c: F.when(c == "", n).otherwise(n * base + digit(c)))


def trimmed_value(t: Column) -> Column:
    """Numeric value of already-trimmed text (may be infinite for huge exponents), else null."""
    marker = F.lower(F.substring(t, 2, 1))
    base = F.when(marker == "x", F.lit(16)).when(marker == "o", F.lit(8)).otherwise(F.lit(2))
    return (
        F.when(t == "", F.lit(0.0))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(PREFIXED_PATTERN), _prefixed_value(t, base))
    )


def text_number(col: Column | str) -> Column:
    """Numeric value of a text cell, or null when the cell is not a finite number."""
    value = trimmed_value(strip_ws(_col(col)))
    return F.when(is_finite(value), value)


def sql_text_number(expr: str) -> str:
    """SQL text of `text_number` applied to the SQL expression `expr` (for use inside SQL lambdas)."""
    t = sql_strip_ws(expr)
    base = f"CASE lower(substring({t}, 2, 1)) WHEN 'x' THEN 16 WHEN 'o' THEN 8 ELSE 2 END"
    digits = (
        f"aggregate(split(lower(substring({t}, 3)), ''), 0D, "
        f"(n, c) -> CASE WHEN c = '' THEN n ELSE n * ({base}) + instr('{DIGITS}', c) - 1 END)"
    )
    value = (
        f"CASE WHEN {t} = '' THEN 0D "
        f"WHEN {t} RLIKE {sql_literal(DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) "
        f"WHEN {t} RLIKE {sql_literal(PREFIXED_PATTERN)} THEN {digits} END"
    )
    # NaN compares above infinity and null compares to nothing, so this keeps finite values only.
    return f"(CASE WHEN abs({value}) < double('infinity') THEN {value} END)"


def with_cell_numbers(df: DataFrame, columns: list[str], prefix: str = "_num") -> tuple[DataFrame, dict[str, str]]:
    """Adds the typed number of each text column (as `cell_number`), computed once per cell.

    Trimming, parsing and the finite check are separate projections whose results are referenced
    more than once, so the optimizer keeps them apart instead of inlining the parser into every
    expression that reads a number; wide exports then stay within generated-code limits.
    """
    names = {c: f"{prefix}_{i}" for i, c in enumerate(columns)}
    trimmed = df.select("*", *[strip_ws(F.col(c)).alias(f"{names[c]}_t") for c in columns])
    parsed = trimmed.select(
        *df.columns, *[trimmed_value(F.col(f"{names[c]}_t")).alias(f"{names[c]}_v") for c in columns]
    )
    typed = parsed.select(
        *df.columns,
        *[
            F.when(F.col(c).isNotNull() & (F.col(c) != "") & is_finite(F.col(f"{names[c]}_v")), F.col(f"{names[c]}_v"))
            .alias(names[c])
            for c in columns
        ],
    )
    return typed, names


def cell_number(col: Column | str) -> Column:
    """Typed view of a raw cell: null for a null or empty cell, else text_number."""
    c = _col(col)
    return F.when(c.isNotNull() & (c != ""), text_number(c))


def cell_missing(col: Column | str, number: Column | None = None) -> Column:
    """A cell is missing when it is null, empty, or numeric with value 0 (0 is falsy in the export).

    `number` is the cell's typed number when already computed (see `with_cell_numbers`).
    """
    c = _col(col)
    n = cell_number(c) if number is None else number
    return c.isNull() | (c == "") | (n.isNotNull() & (n == 0))


def whole_number(col: Column | str) -> Column:
    """Truncate a double towards zero into a long; null stays null."""
    c = _col(col)
    return F.when(is_finite(c), c.try_cast("long"))


def nonzero(col: Column | str) -> Column:
    """A stored number where 0 means 'not given' reads as null."""
    c = _col(col)
    return F.when(c != 0, c)
