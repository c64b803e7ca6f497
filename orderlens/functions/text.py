"""Unicode text folding.

Spark has no built-in Unicode normalization, so these two helpers run as
Arrow-batched pandas UDFs over one column; everything around them (splitting,
exploding, counting) stays in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship these helpers with the UDFs themselves, so Python workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold_city(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def _nfc_lower(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).lower()


@F.pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """Accent-free, lower-case, trimmed name with inner white space collapsed to one space."""
    return values.map(_fold_city, na_action="ignore")


@F.pandas_udf(T.StringType())
def nfc_lower(values: pd.Series) -> pd.Series:
    """Text in Unicode normal form NFC, lower-cased by Unicode rules."""
    return values.map(_nfc_lower, na_action="ignore")


# Separators between terms: any run of characters that are neither Unicode
# letters nor Unicode digits (Java regular-expression classes).
NON_TERM_RUN = r"[^\p{L}\p{Nd}]+"


def terms(text: Column) -> Column:
    """Array of the maximal runs of Unicode letters and digits in already-folded text."""
    return F.filter(F.split(text, NON_TERM_RUN), lambda s: s != F.lit(""))


@F.pandas_udf(T.StringType())
def single_spaced(values: pd.Series) -> pd.Series:
    """Text without white space around it, and with one space for each run of white space inside."""
    return values.map(lambda value: " ".join(value.split()), na_action="ignore")
