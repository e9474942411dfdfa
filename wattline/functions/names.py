"""The plant-name join key.

Unit names in the plant master and names in the operator registry are written
differently (case, accents, unit suffixes such as ``1``, ``G2`` or ``CC 2``).
Both sides are reduced to a key and joined on equality.

Spark has no Unicode NFKD normalization, so the key is computed by a vectorized
pandas UDF.  It only ever runs on dimension tables (one row per plant or
registry row), never on fact rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Suffix rules, applied once each and in this order, after upper-casing and
# accent folding.  \s and \d are Unicode-aware, as in Python's ``re``.
SUFFIX_RULES = (
    (re.compile(r"\s\d+$"), ""),  # a final whitespace and digits: "ALBA 1"
    (re.compile(r"\sG\d+$"), ""),  # a final whitespace, G and digits: "ALBA G3"
    (re.compile(r"\sCC\s*\d*$"), " CC"),  # "ALBA CC 1", "ALBA CC2" to "ALBA CC"
)


def name_key_text(name: str | None) -> str | None:
    """Key of one name; null stays null.

    The key is not idempotent by design: ``ALBA 3 1`` gives ``ALBA 3`` because
    each rule runs once, and a trailing space protects a numeric suffix since
    stripping comes last.
    """
    if name is None:
        return None
    folded = unicodedata.normalize("NFKD", name.upper())
    key = "".join(ch for ch in folded if not unicodedata.combining(ch))
    for pattern, replacement in SUFFIX_RULES:
        key = pattern.sub(replacement, key, count=1)
    return key.strip()


@F.pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None or v is pd.NA else name_key_text(v))


def name_key(c: Column | str) -> Column:
    """Column form of :func:`name_key_text`."""
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)
