"""Column expressions for text: decoding, stripping, Unicode normal form.

Everything here is a built-in Spark expression evaluated in the JVM, except
``nfc`` and ``nfc_keys``: Spark has no Unicode normalisation function, so
those two are small Arrow-batched helpers.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex for Unicode white space as Python's str.strip() sees it: the
# White_Space property plus the four ASCII separator controls.
WS = r"[\s\x1c-\x1f]"
# The same characters one by one.
SPACES = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = r"(?U)" + WS + r"+"

# Charset names that mean "each byte is the code point of equal value".
LATIN1_NAMES = ("iso-8859-1", "latin-1")


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(SPACES))


def collapse_spaces(col: Column) -> Column:
    """Turn each run of Unicode white space into one space and strip."""
    return strip(F.regexp_replace(col, _RUNS, " "))


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header whose name matches ``name`` case-insensitively."""
    wanted = name.lower()
    matches = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == wanted)
    return F.get(matches, 0)["value"]


def declared_charset(headers: Column) -> Column:
    """Lower-cased charset parameter of Content-Type; '' or NULL when absent."""
    content_type = header_value(headers, "content-type")
    return F.lower(F.regexp_extract(content_type, r"(?i)charset\s*=\s*[\"']?([^\"';\s]+)", 1))


def decode_body(body: Column, headers: Column) -> Column:
    """Bytes -> text with the declared charset.

    ISO-8859-1 maps each byte to the code point of equal value; everything
    else is read as UTF-8 with each invalid sequence replaced by U+FFFD.
    """
    charset = declared_charset(headers)
    return F.when(charset.isin(*LATIN1_NAMES), F.decode(body, "ISO-8859-1")).otherwise(
        F.make_valid_utf8(body.cast("string"))
    )


def posting_url(url: Column) -> Column:
    """A posting's identity: its URL without query string or fragment."""
    return F.regexp_replace(url, r"(?s)[?#].*", "")


def pieces(texts: pd.Series, characters: int = 1 << 20) -> Iterator[pd.Series]:
    """An Arrow batch of texts in pieces of about so many characters.

    A function that parses a batch piece by piece never holds the results of all its texts.
    """
    sizes = texts.map(lambda t: 0 if t is None else len(t)).astype("int64")
    for _, piece in texts.groupby((sizes.cumsum() // characters).to_numpy(), sort=False):
        yield piece


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """An Arrow array of texts in slices of about so many bytes, none of them copied.

    A function that turns one slice after the other into Python strings never holds those of a whole batch.
    """
    parts = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="int64") // size
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts[start:end]


def _nfc_strip(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).strip())


def _nfc_values(values: pd.Series) -> pd.Series:
    return values.map(_nfc_strip)


def _canonical_map(record):
    if record is None:
        return None
    items = record.items() if isinstance(record, dict) else record
    chosen: dict = {}
    for key, value in items:
        canon = _nfc_strip(key)
        exact = key == canon
        if canon not in chosen:
            chosen[canon] = (exact, value)
            continue
        had_exact, previous = chosen[canon]
        if had_exact:
            continue
        if exact:
            chosen[canon] = (True, value)
        elif previous is None or (value is not None and value > previous):
            chosen[canon] = (False, value)
    return {key: value for key, (_, value) in chosen.items()}


#: Records whose keys are changed at a time.
RECORDS_AT_ONCE = 500
_RECORD = pa.map_(pa.string(), pa.string())


def _canonical_maps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for records in batches:
        if all(key == _nfc_strip(key) for key in pc.unique(records.keys).to_pylist()):
            yield records
            continue
        for start in range(0, len(records), RECORDS_AT_ONCE):
            changed = [_canonical_map(record) for record in records[start : start + RECORDS_AT_ONCE].to_pylist()]
            yield pa.array([None if record is None else list(record.items()) for record in changed], _RECORD)


# Both helpers are marked non-deterministic only so that the optimizer keeps
# each call in its own projection instead of copying it into aggregates.
nfc = F.pandas_udf(_nfc_values, T.StringType()).asNondeterministic()
canonical_keys = F.arrow_udf(_canonical_maps, T.MapType(T.StringType(), T.StringType())).asNondeterministic()


def with_canonical_record(df: DataFrame, source: str = "record", target: str = "record") -> DataFrame:
    """Replace each key of a map column by its NFC form without surrounding white space.

    Values are unchanged. When two keys become equal the value whose key was
    already canonical wins, otherwise the greatest value in code-point order.
    Key order is the order of first appearance of each canonical key.
    """
    return df.withColumn(target, canonical_keys(F.col(source)))
