"""Text parsing helpers: search words, tracking ids, launch scenes, displayed metrics,
mis-decoded text.

Everything here is a Spark expression except the Unicode normalisation and the
GBK repair, which Spark has no built-in for; those two are Arrow-batched pandas
UDFs that work on one value at a time inside the executor.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's UDF code by value, so Python workers need not import the
# package (executors only get what the task carries).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize_one(word):
    if word is None or (isinstance(word, float) and pd.isna(word)):
        return None
    norm = unicodedata.normalize("NFKC", word).strip().lower()
    return norm or None


@pandas_udf(StringType())
def _normalize_batch(words: pd.Series) -> pd.Series:
    return words.map(_normalize_one)


# Marked non-deterministic only so that the optimizer does not copy the call
# into a filter pushed below it, which would run the Python code twice per row.
_normalize_once = _normalize_batch.asNondeterministic()


def normalize_word(col: Column | str = "word") -> Column:
    """NFKC-normalised, trimmed, lower-cased search word; null when empty.

    Full-width letters and spaces fold to their ASCII forms, so ``'Ｋａｓａ　'``
    and ``'kasa'`` are the same word.
    """
    return _normalize_once(F.col(col) if isinstance(col, str) else col)


# Markers that introduce a tracking id in a mini-app URL: the text after the
# first 'ch=' up to '|', else the text after 'unionid=' up to '&'.
TRACKING_MARKER = "ch="
UNION_MARKER = "unionid="


def _after(url: Column, marker: str, stop: str) -> Column:
    pos = F.instr(url, marker)
    rest = F.substring(url, pos + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(pos > 1, F.split_part(rest, F.lit(stop), F.lit(1)))


def tracking_id(url: Column | str = "url") -> Column:
    """Tracking id of a visit URL, lower-cased; null when absent or blank.

    A marker found at the very start of the URL is ignored.
    """
    u = F.col(url) if isinstance(url, str) else url
    raw = F.coalesce(_after(u, TRACKING_MARKER, "|"), _after(u, UNION_MARKER, "&"))
    low = F.lower(raw)
    return F.when(F.trim(low) != "", low)


def affiliate_id(tid: Column | str = "tracking_id") -> Column:
    """Second dash token of a ``p-`` tracking id, less trailing 'm's and spaces."""
    t = F.col(tid) if isinstance(tid, str) else tid
    second = F.split_part(t, F.lit("-"), F.lit(2))
    return F.when(F.split_part(t, F.lit("-"), F.lit(1)) == "p",
                  F.regexp_replace(second, r"[m ]+$", ""))


def launch_scene(col: Column | str = "launch_json") -> Column:
    """Integer ``scene`` of the launch JSON; null when malformed, quoted or absent."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, "scene long", {"mode": "PERMISSIVE"})
    return parsed["scene"].try_cast("int")


def parse_metric_value(col: Column | str) -> Column:
    """Displayed metric text to a number: strip a trailing '%', round to 2 decimals.

    Null, blank, '--', '-', 'null', 'nan' and infinities are missing (null);
    returns a struct of the number and, for text that is not a number, the text.
    """
    c = F.btrim(F.col(col) if isinstance(col, str) else col)
    low = F.lower(c)
    missing = c.isNull() | (c == "") | low.isin("--", "-", "null", "none", "nan", "+nan", "-nan",
                                                   "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
    body = F.regexp_replace(c, "%$", "")
    number = body.try_cast("decimal(38,10)")
    return F.struct(
        F.when(missing, F.lit(None)).otherwise(F.round(number, 2)).cast("decimal(38,2)").alias("number"),
        F.when(~missing & number.isNull(), c).alias("text"))


def _repair_one(text):
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    try:
        return text.encode("latin-1").decode("gbk")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return text


@pandas_udf(StringType())
def _repair_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_repair_one)


_repair_once = _repair_batch.asNondeterministic()


def repair_encoding(col: Column | str) -> Column:
    """Re-read text that was decoded as Latin-1 but was GBK; other text is kept."""
    return _repair_once(F.col(col) if isinstance(col, str) else col)


def fill_placeholders(col: Column | str, placeholders=("--", "-", "null", "NULL", ""), to=None) -> Column:
    """Placeholder text to null (or to ``to``), after trimming."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.isNull() | c.isin(list(placeholders)), F.lit(to)).otherwise(c)


def composite_key(cols, sep: str = "/") -> Column:
    """Pack several levels into one key; missing levels are skipped."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def extract_records(col: Column | str, pattern: str, names: list[str]) -> Column:
    """All matches of a pattern with len(names) groups, as an array of structs."""
    c = F.col(col) if isinstance(col, str) else col
    parts = [F.regexp_extract_all(c, F.lit(pattern), i + 1) for i in range(len(names))]
    zipped = F.arrays_zip(*parts)
    return F.transform(zipped, lambda z: F.struct(*[z[str(i)].alias(n) for i, n in enumerate(names)]))
