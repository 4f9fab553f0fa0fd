"""Territory codes: keys, cube ids, padding, repairs and recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level names used in the indicator tables.
COMMUNE, DEPARTEMENT, REGION = "commune", "departement", "region"
# Cube territory levels and the indicator level each one feeds.
CUBE_LEVELS = {"COM": COMMUNE, "DEP": DEPARTEMENT, "REG": REGION}
# The three cities split into municipal districts, with their commune codes.
BIG_CITIES = {"Paris": "75056", "Lyon": "69123", "Marseille": "13055"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def territory_key(level: Column | str, code: Column | str) -> Column:
    """Stacked territory key: region codes get the prefix ``reg`` (they collide
    with department codes); other levels pass through. A NULL code stays NULL."""
    lv, cd = _c(level), _c(code)
    return F.when(lv == REGION, F.concat(F.lit("reg"), cd)).otherwise(cd)


def split_geo_id(col: Column | str) -> tuple[Column, Column, Column]:
    """``2025-COM-01001`` -> (``2025``, ``COM``, ``01001``); codes stay text."""
    c = _c(col)
    parts = [F.nullif(F.split_part(c, F.lit("-"), F.lit(i)), F.lit("")) for i in (1, 2, 3)]
    return parts[0], parts[1], parts[2]


def pad_code(col: Column | str, width: int = 2) -> Column:
    """Restore a code read as a number: ``1.0`` -> ``01``. Other text is kept."""
    c = F.trim(_c(col))
    digits = F.split_part(c, F.lit("."), F.lit(1))
    numeric = c.rlike(r"^[0-9]+(\.0*)?$")
    return F.when(numeric & (F.length(digits) < width), F.lpad(digits, width, "0")).when(numeric, digits).otherwise(_c(col))


def repair_code(col: Column | str, width: int = 5) -> Column:
    """Codes longer than ``width`` lose their third character (``880002`` -> ``88002``)."""
    c = _c(col)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, 2), F.substring(c, 4, 1 << 20))).otherwise(c)


def fold_city_label(label: Column | str, cities: dict[str, str] | None = None) -> tuple[Column, Column]:
    """Fold a district label into its city.

    A label equal to a city name, or starting with it followed by a space
    (``Paris 3e Arrondissement``), becomes the city; returns ``(label, city_code)``
    with a NULL code when the label is not a city's.
    """
    c = _c(label)
    name, code = None, None
    for city, city_code in (cities or BIG_CITIES).items():
        cond = (c == city) | c.startswith(city + " ")
        name = F.when(cond, F.lit(city)) if name is None else name.when(cond, F.lit(city))
        code = F.when(cond, F.lit(city_code)) if code is None else code.when(cond, F.lit(city_code))
    return name.otherwise(c), code
