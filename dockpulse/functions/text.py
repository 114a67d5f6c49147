"""Display texts: marker colours, tooltip labels and figure formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_colour(status: Column) -> Column:
    """green for High, orange for Medium, red for everything else."""
    return F.when(status == "High", "green").when(status == "Medium", "orange").otherwise("red")


def shortest_decimal(x: Column) -> Column:
    """A double as the shortest text that reads back as the same value.

    Whole values keep one decimal place (12 prints as 12.0) and NULL prints as
    nan, the way a Python float prints.  Magnitudes from 1e7 up to 1e16 print
    without an exponent; larger ones use Python's ``1e+16`` exponent form.
    """
    java = x.cast("string")
    mantissa = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?[0-9]+)$", 1)
    exponent = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?[0-9]+)$", 2)
    big = F.abs(x) >= 1e16
    small = (F.abs(x) < 1e-4) & (x != 0)
    mid_exponent = java.contains("E") & ~big & ~small
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,6)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    exp_int = exponent.cast("int")
    sci_mantissa = F.regexp_replace(mantissa, r"\.0$", "")
    sci = F.concat(
        sci_mantissa,
        F.lit("e"),
        F.when(exp_int < 0, "-").otherwise("+"),
        F.lpad(F.abs(exp_int).cast("string"), 2, "0"),
    )
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("nan"))
        .when(mid_exponent, plain)
        .when(big | small, sci)
        .otherwise(java)
    )


def fixed_decimal(x: Column, places: int) -> Column:
    """Fixed decimals with ties to even on the exact binary value.

    No thousands separators; NULL prints as nan.
    """
    return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(
        F.regexp_replace(F.format_number(x, places), ",", "")
    )


def percent_text(x: Column) -> Column:
    """One decimal followed by a percent sign, e.g. 12.2%."""
    return F.concat(fixed_decimal(x, 1), F.lit("%"))


def station_label(name: Column, station_id: Column, bikes: Column, pct: Column, status: Column) -> Column:
    """The five-part HTML tooltip of a map marker.

    A NULL name prints as None and NULL numbers as nan, so no part blanks
    the label.  Names are inserted as they are.
    """
    return F.concat(
        F.lit("<b>"), F.coalesce(name, F.lit("None")),
        F.lit("</b><br>ID: "), F.coalesce(station_id, F.lit("None")),
        F.lit("<br>Bikes Available: "), shortest_decimal(bikes),
        F.lit("<br>Availability: "), shortest_decimal(pct),
        F.lit("%<br>Status: "), F.coalesce(status, F.lit("None")),
    )
