"""Column expressions for the text formats and cleaning rules of the library.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vertex text line: '#<id>@<rank>@[<neighbour>, <neighbour>, ...]#'.
VERTEX_LINE_PATTERN = r"^#([^@]*)@([^@]*)@\[([^\]\[]*)\]#$"
# The id prefix of a vertex line, '#<integer>@'.
VERTEX_ID_PREFIX = r"^#(-?[0-9]+)@"
# A vertex id: a decimal integer, optionally negative.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A rank: a non-negative decimal, optionally with an exponent ('1.0E-6').
RANK_PATTERN = r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# One entry of a neighbour list: an integer with optional surrounding spaces.
NEIGHBOUR_ENTRY_PATTERN = r"^\s*-?[0-9]+\s*$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, TABs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def format_double(col: Column) -> Column:
    """Shortest decimal that reads back to the same double.

    Spark prints doubles like Java: plain notation from 1e-3 up to 1e7 and
    an 'E' exponent outside that range, e.g. ``1.5857225E-5`` or ``0.14375``.
    """
    return col.cast("double").cast("string")


def format_neighbours(col: Column) -> Column:
    """``[a, b, c]``; ``[]`` for an empty list."""
    return F.concat(F.lit("["), F.array_join(col, ", "), F.lit("]"))


def vertex_line(id_col: Column, rank_col: Column, neighbours_col: Column) -> Column:
    """The vertex text line of a record, without a trailing TAB."""
    return F.concat(
        F.lit("#"), id_col.cast("string"), F.lit("@"), format_double(rank_col), F.lit("@"), format_neighbours(neighbours_col), F.lit("#")
    )


def rank_line(id_col: Column, rank_col: Column) -> Column:
    """The rank text line ``(<id>,<rank>)``."""
    return F.concat(F.lit("("), id_col.cast("string"), F.lit(","), format_double(rank_col), F.lit(")"))


def normalize_host(col: Column) -> Column:
    """Host names compare case-insensitively and without surrounding spaces."""
    return F.lower(strip_ws(col))


def normalize_url(col: Column) -> Column:
    """Trim white space and lower-case the scheme and host of a URL.

    Path, query and fragment keep their case.
    """
    trimmed = strip_ws(col)
    pattern = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$"
    has_scheme = trimmed.rlike(pattern)
    rebuilt = F.concat(
        F.lower(F.regexp_extract(trimmed, pattern, 1)),
        F.lower(F.regexp_extract(trimmed, pattern, 2)),
        F.regexp_extract(trimmed, pattern, 3),
    )
    return F.when(has_scheme, rebuilt).otherwise(trimmed)
