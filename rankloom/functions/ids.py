"""Expressions over node ids: URL host names and look-alike folding."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's helpers to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def url_host(node: Column) -> Column:
    """Host of an id that starts with exactly ``http://`` or ``https://``.

    The host runs up to the first ``/``, ``?``, ``#`` or ``:``; ASCII letters are
    lower-cased and other characters kept.  Any other id gives null.
    """
    host = F.regexp_extract(node, r"^https?://([^/?#:]*)", 1)
    return F.when(node.rlike(r"^https?://"), F.translate(host, _UPPER, _LOWER))


def _fold_one(value: str) -> str:
    folded = unicodedata.normalize("NFC", value).lower()
    if folded.endswith("/"):
        folded = folded[:-1]
    if folded and folded.isascii() and folded.isdigit():
        folded = folded.lstrip("0") or "0"
    return folded


@pandas_udf(StringType())
def _fold_batch(ids: pd.Series) -> pd.Series:
    return ids.map(_fold_one)


def fold_id(node: Column) -> Column:
    """Folded form used to spot ids that look alike.

    NFC, full Unicode lower case, one trailing ``/`` removed, and leading zeros
    of an all-digit id removed (keeping one digit).  Spark has no Unicode
    normalisation function, so this is an Arrow-batched pandas helper; it is
    applied to distinct ids only.
    """
    return _fold_batch(node)


def fold_ascii_id(node: Column) -> Column:
    """The same folding for ids made only of ASCII characters, as built-in expressions.

    NFC leaves ASCII text unchanged and lower case of ASCII is the letter
    mapping, so these ids never need Python.
    """
    low = F.translate(node, _UPPER, _LOWER)
    trimmed = F.when(low.endswith("/"), low.substr(F.lit(1), F.length(low) - 1)).otherwise(low)
    unpadded = F.coalesce(F.nullif(F.regexp_replace(trimmed, r"^0+", ""), F.lit("")), F.lit("0"))
    return F.when(trimmed.rlike(r"^[0-9]+$"), unpadded).otherwise(trimmed)


def with_folded_ids(ids: DataFrame, column: str = "node", out: str = "folded") -> DataFrame:
    """Add the folded form of ``column``; only ids with non-ASCII characters go through Python.

    The rows are split by a built-in test, folded JVM-side where that is exact
    and by the Arrow-batched helper otherwise, and put back together.
    """
    ascii_only = F.col(column).rlike(r"^[\x00-\x7F]*$")
    plain = ids.filter(ascii_only).withColumn(out, fold_ascii_id(F.col(column)))
    other = ids.filter(~ascii_only).withColumn(out, fold_id(F.col(column)))
    return plain.unionByName(other)
