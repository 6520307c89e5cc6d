"""Comparing names across spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE = re.compile(f"[{''.join(map(chr, _SPACES))}]+")


def plain_name(name: str) -> str:
    """The name without accents, case and needless white space; names that differ only in those become equal."""
    letters = [c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"]
    return _SPACE.sub(" ", "".join(letters).casefold()).strip(" ")


def plain_names(names: Column) -> Column:
    """``plain_name`` of every name; Spark's collations match more than that, and it has no Unicode decomposition."""

    def batch(values: pd.Series) -> pd.Series:
        return values.map(plain_name, na_action="ignore")

    return F.pandas_udf(batch, "string")(names)
