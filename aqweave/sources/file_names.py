"""The object-name rule: which objects are hourly inputs, and their code and year.

An object is an hourly input when its whole key starts with ``hourly`` or
``Hourly`` and the part before its first ``.``, split on ``_``, names a loaded
code and a non-zero whole-number year.  The code is the second token; a second
token ``RH`` means the humidity file ``RH_DP``, whose year is then the fourth
token.  Extra tokens and extensions are ignored.

The rule is one anchored pattern, applied to each row where it is read: defining a
query runs nothing, and no table of names is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqweave import catalog

_OTHER_CODES = "|".join(c for c in catalog.CODES if c != catalog.HUMIDITY_CODE)

#: Group 1 is the code, empty for humidity files; group 2 is the year.
HOURLY_NAME = rf"^(?:{'|'.join(catalog.HOURLY_PREFIXES)})[^_.]*_(?:RH_[^_.]*|({_OTHER_CODES}))_\s*([+-]?[0-9]+)\s*(?:[_.]|$)"


def _family_expr(code: Column) -> Column:
    expr = None
    for fam in catalog.FAMILIES:
        cond = code.isin(*catalog.codes_of(fam))
        expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    return expr


def file_name_fields(name: Column | str) -> tuple[Column, Column, Column, Column]:
    """``(accepted, code, source_year, family)`` of an object key column.

    ``code``, ``source_year`` and ``family`` are NULL when the key is not accepted.
    """
    name = F.col(name) if isinstance(name, str) else name
    found = F.regexp_extract(name, HOURLY_NAME, 1)
    code = F.when(found == "", F.lit(catalog.HUMIDITY_CODE)).otherwise(found)
    year = F.regexp_extract(name, HOURLY_NAME, 2).try_cast("int")
    accepted = F.coalesce(year != 0, F.lit(False))
    return (
        accepted,
        F.when(accepted, code),
        F.when(accepted, year),
        F.when(accepted, _family_expr(code)),
    )


def parse_file_names(listing: DataFrame, key: str = "object_key") -> DataFrame:
    """One row per listed object: ``object_key, accepted, code, source_year, family``."""
    accepted, code, year, family = file_name_fields(key)
    return listing.select(
        F.col(key).alias("object_key"),
        accepted.alias("accepted"),
        code.alias("code"),
        year.alias("source_year"),
        family.alias("family"),
    )


def select_year_files(listing: DataFrame, years) -> DataFrame:
    """Accepted hourly objects of the chosen years, routed to their family.

    Columns: ``object_key, code, source_year, family, size_bytes, last_modified``.
    Two objects of one code and year are both listed; an empty year set gives no rows.
    """
    years = sorted({int(y) for y in years})
    accepted, code, year, family = file_name_fields("object_key")
    tagged = listing.select(
        "object_key",
        accepted.alias("accepted"),
        code.alias("code"),
        year.alias("source_year"),
        family.alias("family"),
        "size_bytes",
        "last_modified",
    )
    if not years:
        return tagged.where(F.lit(False)).drop("accepted")
    return tagged.where(F.col("accepted") & F.col("source_year").isin(*years)).drop("accepted")


def tag_source(raw: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Keep rows of accepted objects and add their ``code`` and ``source_year``.

    An accepted name has its code between its first two ``_`` and its year after
    them, one token later in humidity files.  Finding them there costs less than
    the pattern, and filters on the code may repeat it for every row.
    """
    def token(number: int) -> Column:
        return F.substring_index(F.substring_index(name_col, "_", number), "_", -1)

    humidity = token(2) == "RH"
    year = F.substring_index(F.when(humidity, token(4)).otherwise(token(3)), ".", 1).try_cast("int")
    return raw.where(file_name_fields(name_col)[0]).withColumns({"code": F.when(humidity, catalog.HUMIDITY_CODE).otherwise(token(2)), "source_year": year})
