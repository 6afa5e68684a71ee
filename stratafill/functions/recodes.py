"""Crosswalks from interview responses to phone survey codes, plus simple label recodes.

``compat=True`` uses the legacy crosswalks, so that earlier results can be reproduced. ``compat=False``
uses the corrected ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafill.functions.expressions import sql_literals, quote_identifier
from stratafill.functions.parsing import regex_full_match

# Maps each phone survey race code to the corresponding interview race codes.
RACE_CROSSWALK = {
    1: (1,),  # White
    2: (2,),  # Black
    3: (6, 7, 12),  # Asian: Chinese, Filipino, Asian Indian
    4: (3,),  # American Indian or Alaska Native
    6: (16, 17),  # Other or multiple races
}
HISPANIC = 5

# Interview origin codes. The legacy crosswalk also classifies Hispanic origins 1 to 8 by race.
HISPANIC_ORIGINS = tuple(range(12))
NO_HISPANIC_ORIGIN = 12
LEGACY_ORIGINS_CODED_BY_RACE = (1, 2, 3, 4, 5, 6, 7, 8, 12)

# Age bands: 1 is 18 to 24, followed by five-year bands up to 13, which is 80 and over. The legacy crosswalk
# maps ages 7 to 9 to the "unknown" band and all other minors to -1.
ADULT_AGE = 18
LAST_AGE_BAND = 13
UNKNOWN_AGE_BAND = 14
AGES_CODED_AS_UNKNOWN = (7, 8, 9)
NO_AGE_BAND = -1

PLATFORMS = ("android", "ios")


def _try_cast_int(col: str) -> str:
    return f"try_cast({quote_identifier(col)} AS INT)"


def recode_race(origin_col: str, race_col: str, compat: bool = True) -> Column:
    """Map Hispanic origin and race to the phone survey race code; NULL if either input is not a code."""
    origin = _try_cast_int(origin_col)
    race = _try_cast_int(race_col)
    race_branches = " ".join(
        f"WHEN {race} IN ({sql_literals(old)}) THEN {new}"
        for new, old in RACE_CROSSWALK.items()
    )
    if compat:
        is_coded_by_race = f"{origin} IN ({sql_literals(LEGACY_ORIGINS_CODED_BY_RACE)})"
        code = f"coalesce(if({is_coded_by_race}, CASE {race_branches} END, NULL), {HISPANIC})"
    else:
        code = f"""CASE WHEN {origin} IN ({sql_literals(HISPANIC_ORIGINS)}) THEN {HISPANIC}
                        WHEN {origin} = {NO_HISPANIC_ORIGIN} THEN CASE {race_branches} END END"""
    return F.expr(f"if({origin} IS NULL OR {race} IS NULL, NULL, {code})")


def recode_age_band(age_col: str, compat: bool = True) -> Column:
    """Map age in years to the phone survey age band. The corrected crosswalk returns NULL for minors."""
    age = _try_cast_int(age_col)
    adult_band = f"int(least({LAST_AGE_BAND}, greatest(1, {age} DIV 5 - 3)))"
    minor_band = f"if({age} IN ({sql_literals(AGES_CODED_AS_UNKNOWN)}), {UNKNOWN_AGE_BAND}, {NO_AGE_BAND})"
    return F.expr(
        f"""CASE WHEN {age} >= {ADULT_AGE} THEN {adult_band}
                 WHEN {age} < {ADULT_AGE} THEN {minor_band if compat else 'NULL'} END"""
    )


def indicator(col: str, positive: Sequence[int | str] = (1,)) -> Column:
    """Return 1 for values in ``positive`` and 0 for anything else, including NULL."""
    return F.expr(f"if({quote_identifier(col)} IN ({sql_literals(positive)}), 1, 0)")


def normalize_label(col: str) -> Column:
    """Trim and lowercase free text, converting empty results to NULL."""
    return F.expr(f"nullif(lower(trim({quote_identifier(col)})), '')")


def platform(col: str) -> Column:
    """Normalize a subject-entered mobile OS name to 'android', 'ios' or 'other'."""
    branches = [
        f"WHEN {regex_full_match(quote_identifier(col), f'(?i) *{name} *')} THEN '{name}'"
        for name in PLATFORMS
    ]
    return F.expr(f"CASE {' '.join(branches)} ELSE 'other' END")
