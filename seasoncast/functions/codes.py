"""Administrative codes of municipalities.

A municipality code (geocode) has seven digits; its first two digits are the
state code (uf_code).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code7(geocode) -> Column:
    """Geocode left-padded with zeros to seven digits; null if too long or not all digits.

    ``lpad`` truncates longer strings, so the length is checked first.
    """
    g = _col(geocode)
    return F.when(
        (F.length(g) <= 7) & (F.length(g) > 0) & g.rlike("^[0-9]+$"),
        F.lpad(g, 7, "0"),
    )


def uf_code(geocode) -> Column:
    """State code: the first two digits of the geocode as an integer."""
    return F.substring(_col(geocode), 1, 2).try_cast("int")


def is_seven_digits(geocode) -> Column:
    return F.coalesce(_col(geocode).rlike("^[0-9]{7}$"), F.lit(False))


def normalise_label(c) -> Column:
    """Trim and lower-case a label such as a disease name."""
    return F.lower(F.trim(_col(c)))
