"""Street-name normalisation (a small Arrow-batched helper)."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalise_name(name: str | None) -> str | None:
    """Unicode NFC, case-folded, outer white space removed, inner runs made one space; empty → None."""
    if name is None:
        return None
    s = _SPACES.sub(" ", unicodedata.normalize("NFC", name).casefold()).strip()
    return s or None


@pandas_udf(StringType())
def _normalise(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore")


def normalised_street(col: str = "street_name") -> Column:
    """Column of normalised street names (null for null or blank names)."""
    return _normalise(F.col(col))
