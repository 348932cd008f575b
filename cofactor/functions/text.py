"""Text normalisation of words for lookups.

Spark has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF (Arrow batches); lower-casing and trimming follow Python's full
Unicode rules in the same pass, so one word is normalised by one function.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Functions of this module run in Python workers; they travel by value, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_lower_trim(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).lower().strip()


def _trim_nfc_lower(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip()).lower()


@F.pandas_udf(StringType())
def nfc_lower_trim(words: pd.Series) -> pd.Series:
    """NFC, then full Unicode lower-casing, then trimming white space at both ends."""
    return words.map(_nfc_lower_trim)


@F.pandas_udf(StringType())
def trim_nfc_lower(words: pd.Series) -> pd.Series:
    """Trimming white space, then NFC, then full Unicode lower-casing."""
    return words.map(_trim_nfc_lower)


def lookup_form(col: Column | str, order: str = "nfc_lower_trim") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return nfc_lower_trim(c) if order == "nfc_lower_trim" else trim_nfc_lower(c)
