"""Name normalisation for collision checks.

Spark has no Unicode normalisation function, so this one step is a vectorised pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalize_text(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@F.pandas_udf(T.StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(_normalize_text, na_action="ignore")


def normalize_name(col: Column | str) -> Column:
    """NFKC form, lower case, outer white space removed and inner runs collapsed."""
    return _normalize_batch(F.col(col) if isinstance(col, str) else col)
