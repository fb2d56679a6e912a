"""Name normalisation for areas, countries and continents.

Published names differ in case, spacing and punctuation between the panel
and the lookup ("Upper, Eltor " against "upper eltor").  Both sides are
brought to one form before any grouping or join: lower case, every comma
turned into a space, white-space runs collapsed to one space, trimmed.
Accents and other characters (such as a trailing ``*``) are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State values that stand for "the whole country" once normalised.
COUNTRY_LEVEL_STATES = ("", "nan")


def normalize_name(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    spaced = F.regexp_replace(F.translate(F.lower(col), ",", " "), r"\s+", " ")
    return F.trim(spaced)


def scrub_commas(c: Column | str) -> Column:
    """Each comma becomes a space, so the field cannot split a CSV line; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, ",", " ")


def is_country_level(state: Column | str) -> Column:
    """True when a state is missing, so the row describes its whole country."""
    col = F.col(state) if isinstance(state, str) else state
    return col.isNull() | normalize_name(col).isin(*COUNTRY_LEVEL_STATES)


def area_key(state: Column | str, country: Column | str) -> Column:
    """Normalised state, or the normalised country for country-level rows."""
    state_col = F.col(state) if isinstance(state, str) else state
    return F.when(is_country_level(state_col), normalize_name(country)).otherwise(
        normalize_name(state_col))
