"""Text normalisation: Unicode forms, name keys, web hosts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from tabwright._shipping import ship_by_value


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark has no built-in normaliser).

    Arrow-batched; the only per-value Python work is the normalisation.
    """
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def collapse_spaces(c: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def name_key(c: Column) -> Column:
    """Matching key for names: NFC, lower case, trimmed, inner white space collapsed."""
    return collapse_spaces(F.lower(nfc(c)))


def web_host(c: Column) -> Column:
    """Host of a web address: trimmed, lower-cased, no scheme, no path, no leading 'www.'."""
    s = F.lower(F.trim(c))
    s = F.regexp_replace(s, r"^https?://", "")
    s = F.regexp_replace(s, r"/.*$", "")
    return F.regexp_replace(s, r"^www\.", "")


ship_by_value(__name__)
