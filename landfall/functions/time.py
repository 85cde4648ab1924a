"""Time expressions that do not depend on the session time zone.

Epoch columns hold whole seconds. Delivery names carry a ``ddMMyyyy`` date
token and an ``HHmm`` hour token, both meant as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_text(epoch: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' text in UTC; null stays null."""
    ntz = F.expr(_EPOCH_NTZ) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), epoch.cast("decimal(18,6)")
    )
    return F.date_format(ntz, "yyyy-MM-dd HH:mm:ss")


def date_token(token: Column) -> Column:
    """A ``ddMMyyyy`` token as a date, null when it is not one."""
    valid = token.rlike("^[0-9]{8}$")
    return F.when(valid, F.to_date(F.try_to_timestamp(token, F.lit("ddMMyyyy"))))


def number_token(token: Column) -> Column:
    """An all-digit token as a number for ordering, null otherwise."""
    return F.when(token.rlike("^[0-9]{1,38}\\z"), token.cast("decimal(38,0)"))


def hour_minutes(token: Column) -> Column:
    """Seconds after midnight of an ``HHmm`` token, null when it is not one."""
    valid = token.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$")
    hours = F.substring(token, 1, 2).cast("int")
    minutes = F.substring(token, 3, 2).cast("int")
    return F.when(valid, hours * 3600 + minutes * 60)


def delivery_stamp(date_tok: Column, hour_tok: Column) -> Column:
    """UTC instant stamped in a delivery name, null when either token is invalid."""
    day = date_token(date_tok)
    seconds = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + hour_minutes(hour_tok)
    return F.timestamp_seconds(seconds)


def delivery_order_columns(date_tok: Column, hour_tok: Column, version_tok: Column,
                           name: Column) -> list[Column]:
    """Sort keys of delivery order: parsed date, numeric hour, numeric version, name.

    Unparseable tokens sort last.
    """
    return [
        date_token(date_tok).asc_nulls_last(),
        number_token(hour_tok).asc_nulls_last(),
        number_token(version_tok).asc_nulls_last(),
        name.asc_nulls_last(),
    ]
