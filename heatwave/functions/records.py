"""Text forms of a sensor reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwave.functions.numbers import double_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def reading_text(
    id: Column | str = "id",
    epoch_s: Column | str = "epoch_s",
    temperature: Column | str = "temperature",
) -> Column:
    """``SensorReading{id='sensor_6', timeStamp=1547718201, temperature=15.4}``.

    The form downstream consumers of the text topics parse.  Null fields
    print as ``null``.
    """
    return F.concat(
        F.lit("SensorReading{id='"), _or_null(_col(id)),
        F.lit("', timeStamp="), _or_null(_col(epoch_s).cast("string")),
        F.lit(", temperature="), _or_null(double_text(_col(temperature))),
        F.lit("}"),
    )


def reading_csv(
    id: Column | str = "id",
    epoch_s: Column | str = "epoch_s",
    temperature: Column | str = "temperature",
) -> Column:
    """``id,epoch_s,temperature`` -- the line form reading files carry."""
    return F.concat_ws(
        ",", _col(id), _col(epoch_s).cast("string"), double_text(_col(temperature))
    )


def labelled(label: str, text: Column) -> Column:
    """``label> text``, the prefix a labelled print sink adds."""
    return F.concat(F.lit(f"{label}> "), text)
