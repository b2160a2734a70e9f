"""Scalar expressions: keys, site tags, strict parsing and money.

Everything here returns a ``Column`` made of Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claim files name their hospital in the path: (substring, site tag), first match wins.
CLAIM_PATH_SITES = (("hospital1", "hosa"), ("hospital2", "hosb"))

# Provider ids of the fact carry a site prefix: 'H1-' for hos-a, 'H2-' for every other site.
PROVIDER_PREFIXES = (("hos-a", "H1-"),)
PROVIDER_DEFAULT_PREFIX = "H2-"

# Claim site tags and the EMR datasource they stand for.
CLAIM_SITE_TO_DATASOURCE = (("hosa", "hos-a"), ("hosb", "hos-b"))

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(columns, seed: int = 0) -> Column:
    """A 64-bit hash of a row's ``columns`` that tells a NULL in one column from a NULL in another."""
    return F.xxhash64(F.lit(seed), *[_col(c) for c in columns], *[_col(c).isNull() for c in columns])


def source_key(id_col, site_col="datasource") -> Column:
    """``<id>-<site>``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(id_col), F.lit("-"), _col(site_col))


def site_prefixed(id_col, site_col="datasource", prefixes=PROVIDER_PREFIXES,
                  default=PROVIDER_DEFAULT_PREFIX) -> Column:
    """Prefix an id by its site; any other site, NULL included, gets ``default``."""
    site = _col(site_col)
    expr = None
    for value, prefix in prefixes:
        cond = site == F.lit(value)
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    prefix_col = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return F.concat(prefix_col, _col(id_col))


def site_from_path(path_col, rules=CLAIM_PATH_SITES) -> Column:
    """Tag a row by a case-sensitive substring of its file path; first rule wins, else NULL."""
    path = _col(path_col)
    expr = None
    for needle, tag in rules:
        cond = path.contains(needle)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr


def claim_site_to_datasource(site_col, mapping=CLAIM_SITE_TO_DATASOURCE) -> Column:
    """Map a claim site tag to the EMR datasource it names; others give NULL."""
    site = _col(site_col)
    expr = None
    for tag, ds in mapping:
        cond = site == F.lit(tag)
        expr = F.when(cond, F.lit(ds)) if expr is None else expr.when(cond, F.lit(ds))
    return expr


def parse_iso_date(text_col, allow_spaces: bool = False) -> Column:
    """A DATE from text written ``YYYY-MM-DD`` and naming a real day; anything else is NULL."""
    text = _col(text_col)
    if allow_spaces:
        text = F.trim(text)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_amount(text_col, allow_spaces: bool = False) -> Column:
    """A DOUBLE from an optional sign, digits and an optional decimal part; anything else is NULL."""
    text = _col(text_col)
    if allow_spaces:
        text = F.trim(text)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def money(c) -> Column:
    """A money value rounded to cents as DECIMAL(18,2); NULL counts as 0."""
    return F.coalesce(_col(c).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def money_sum(c) -> Column:
    """Sum of cent-rounded values, kept at DECIMAL(18,2)."""
    return F.sum(money(c)).cast("decimal(18,2)")


def utc_date(ts_col) -> Column:
    """The calendar date of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts_col))


def ratio(num, den) -> Column:
    """``num / den`` as DOUBLE, NULL when the denominator is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
