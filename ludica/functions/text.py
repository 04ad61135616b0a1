"""Text helpers shared by the jobs: white-space trimming, empty handling and UTC rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming names, ids and cells: ASCII white space (tab to
# carriage return, space), the information separators, NEL, NBSP and the Unicode space separators.
WHITE_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E), 0x20, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)
WHITE_SPACE = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (Spark's trim only drops spaces).

    `btrim` with an explicit character set is a plain scan, much cheaper per row than a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for any text: quotes, backslashes and non-ASCII escaped."""
    out = []
    for ch in text:
        if ch in ("'", "\\"):
            out.append("\\" + ch)
        elif 0x20 <= ord(ch) < 0x7F:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def sql_strip_ws(expr: str) -> str:
    """SQL text of `strip_ws` applied to the SQL expression `expr`."""
    return f"btrim({expr}, {sql_literal(WHITE_SPACE_CHARS)})"


def remove_ws(col: Column | str) -> Column:
    """Remove all white space, wherever it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"[{WHITE_SPACE}]+", "")


def empty_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def utc_day(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def iso_millis_utc(col: Column | str) -> Column:
    """ISO-8601 UTC rendering with milliseconds (truncated) and a Z suffix, e.g. 2020-01-02T03:04:05.678Z.

    Built from the epoch microseconds, so the session time zone plays no part.
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros)
    rest = micros - days * day_micros
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        date,
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        (F.floor(rest / F.lit(60_000_000)) % 60).cast("int"),
        (F.floor(rest / F.lit(1_000_000)) % 60).cast("int"),
        (F.floor(rest / F.lit(1_000)) % 1000).cast("int"),
    )


def shortest_number_text(col: Column | str) -> Column:
    """Shortest decimal text of a double that reads back as the same number, without exponent or '.0'.

    Spark renders large and tiny doubles in exponent form ('1.0E7'); those go through an exact decimal.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = F.regexp_replace(c.cast("string"), r"\.0$", "")
    exact = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", ""
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.cast("string").contains("E"), F.coalesce(exact, plain)
    ).otherwise(plain)
