"""Source types, lake types and the strict text-to-number conversions.

Deliveries declare source-database types in their descriptors. The loader
maps them to lake types; the gate separately checks them against an
allow-list. Both match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source types the loader stores as text.
STRING_SOURCE_TYPES = (
    "char", "nchar", "varchar", "nvarchar", "ntext",
    "datetime", "timestamp", "image",
    "binary", "varbinary", "text",
)
# Source types the loader stores as double.
DOUBLE_SOURCE_TYPES = ("money",)

# Source types the gate accepts in registries and descriptors.
ALLOWED_SOURCE_TYPES = (
    "int", "float", "smallint", "nvarchar", "varchar", "char", "nchar",
    "timestamp", "datetime", "ntext", "image", "money",
)

# Lake type -> Spark SQL type of the stored column.
SPARK_TYPES = {
    "STRING": "string",
    "DOUBLE": "double",
    "INT": "int",
    "SMALLINT": "smallint",
    "FLOAT": "float",
    "BIGINT": "bigint",
}
INTEGER_LAKE_TYPES = ("INT", "SMALLINT", "BIGINT")
DECIMAL_LAKE_TYPES = ("FLOAT", "DOUBLE")
NUMERIC_LAKE_TYPES = INTEGER_LAKE_TYPES + DECIMAL_LAKE_TYPES

# Optional ASCII blanks, optional sign, ASCII digits.
_INTEGER_TEXT = r"^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*\z"
# Optional ASCII blanks, decimal notation with optional sign, point and exponent.
_DECIMAL_TEXT = (
    r"^[ \t\n\r\f\x0B]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r\f\x0B]*\z"
)


def lake_type(source_type: Column) -> Column:
    """Lake type of a declared source type; unknown types are upper-cased."""
    return (
        F.when(source_type.isin(*STRING_SOURCE_TYPES), F.lit("STRING"))
        .when(source_type.isin(*DOUBLE_SOURCE_TYPES), F.lit("DOUBLE"))
        .otherwise(F.upper(source_type))
    )


def spark_type_name(lake: Column) -> Column:
    """Spark type name of a lake type, null for lake types with no stored type."""
    expr = F.lit(None).cast("string")
    for lake_name, spark_name in reversed(list(SPARK_TYPES.items())):
        expr = F.when(lake == F.lit(lake_name), F.lit(spark_name)).otherwise(expr)
    return expr


def is_allowed_type(source_type: Column) -> Column:
    """True when the gate accepts the type; a null type is not accepted."""
    return F.coalesce(source_type.isin(*ALLOWED_SOURCE_TYPES), F.lit(False))


def parse_integer(text: Column, spark_type: str) -> Column:
    """Strict integer parse: sign and ASCII digits within range, else null."""
    return F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast(spark_type)


def parse_decimal(text: Column, spark_type: str) -> Column:
    """Strict decimal parse: optional sign, point and exponent, else null."""
    return F.regexp_extract(text, _DECIMAL_TEXT, 1).try_cast(spark_type)


def text_to_lake(text: Column, lake: str | None) -> Column:
    """Convert a delivered text field to its lake type.

    Unknown lake types (those with no Spark type) keep the text.
    """
    spark_type = SPARK_TYPES.get(lake or "")
    if lake in INTEGER_LAKE_TYPES:
        return parse_integer(text, spark_type)
    if lake in DECIMAL_LAKE_TYPES:
        return parse_decimal(text, spark_type)
    return text.cast("string")


def quote_ident(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_to_lake_sql(text: str, lake: str | None) -> str:
    """SQL text of :func:`text_to_lake` for a SQL expression ``text``.

    Building wide projections as SQL text keeps plan construction to one call
    per projection, however many columns a descriptor has.
    """
    spark_type = SPARK_TYPES.get(lake or "")
    if lake in INTEGER_LAKE_TYPES or lake in DECIMAL_LAKE_TYPES:
        pattern = _INTEGER_TEXT if lake in INTEGER_LAKE_TYPES else _DECIMAL_TEXT
        return f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS {spark_type})"
    return f"CAST({text} AS STRING)"


def convert_stored_sql(name: str, from_type: str, lake: str | None) -> str:
    """SQL text of :func:`convert_stored` for a stored column."""
    target = stored_spark_type(lake)
    col = quote_ident(name)
    if from_type == target:
        return col
    if from_type == "string":
        return text_to_lake_sql(col, lake)
    return f"try_cast({col} AS {target})"


def stored_spark_type(lake: str | None) -> str:
    """Spark type a column of this lake type is stored as (text when unknown)."""
    return SPARK_TYPES.get(lake or "", "string")


def convert_stored(value: Column, from_type: str, lake: str | None) -> Column:
    """Convert a stored column to a new lake type (schema change between loads)."""
    target = stored_spark_type(lake)
    if from_type == target:
        return value
    if from_type == "string":
        return text_to_lake(value, lake)
    return value.try_cast(target)
