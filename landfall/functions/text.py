"""Column expressions for the delimited text of deliveries.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of descriptors, data files and registries.
SEP = ";"
# Text that stands for a null field in data files (Hive text convention).
NULL_TOKEN = "\\N"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    return F.regexp_replace(line, "\\r\\z", "")


def split_fields(line: Column) -> Column:
    """Split on ';' keeping empty fields, with no quoting."""
    return F.split(line, SEP, -1)


def field(fields: Column, index0: int | Column) -> Column:
    """Field at a 0-based position, null when the line is too short."""
    idx = index0 if isinstance(index0, Column) else F.lit(index0)
    return F.get(fields, idx)


def null_token(value: Column) -> Column:
    """Map the null marker to null; an empty field stays an empty string."""
    return F.when(value == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(value)


def path_segment(path: Column, from_end: int) -> Column:
    """Segment of a '/'-separated path counted from the end (1 = last)."""
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def file_extension(file_name: Column) -> Column:
    """Text after the last dot, unchanged; empty string when there is no dot."""
    return F.regexp_extract(file_name, "\\.([^.]*)\\z", 1)


def file_stem(file_name: Column) -> Column:
    """File name without its last dot and extension."""
    return F.regexp_replace(file_name, "\\.[^.]*\\z", "")
