"""Sectioned text: the crawl's intermediate form of a job record.

A page's ordered (heading, text) pairs are rendered as ``=== heading ===``
lines followed by the text, split back with one regular expression, and
folded into a map. The split pattern ends in a look-ahead for *two* equals
signs, so a value such as ``x == y`` is cut to ``x`` and a value holding
``===`` shifts the pairing of the text after it. Records keep that cut.
All three steps are built-in array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import WS, strip

# The crawl's section pattern in Java syntax: '.' stops only at '\n' (d),
# white space is Unicode white space (U), and the value runs up to the next
# '==' or the end of the text. The text before the value's first '=' is taken
# at once, so only the rest is searched character by character.
SECTION_PATTERN = r"(?Ud)===" + WS + r"*(.*?)" + WS + r"*===" + WS + r"*([^=]*+[\s\S]*?)(?===|\z)"


def render_sections(pairs: Column) -> Column:
    """array<struct<key, value>> -> '=== key ===\\nvalue' blocks joined by newlines."""
    blocks = F.transform(pairs, lambda p: F.concat(F.lit("=== "), p["key"], F.lit(" ===\n"), p["value"]))
    return F.array_join(blocks, "\n")


def parse_sections(text: Column) -> Column:
    """Sectioned text -> array<struct<key, value>>, both stripped."""
    keys = F.transform(F.regexp_extract_all(text, F.lit(SECTION_PATTERN), 1), strip)
    values = F.transform(F.regexp_extract_all(text, F.lit(SECTION_PATTERN), 2), strip)
    return F.transform(
        F.arrays_zip(keys.alias("key"), values.alias("value")),
        lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value")),
    )


def section_keys(pairs: Column) -> Column:
    """Distinct keys in order of first appearance."""
    return F.array_distinct(F.transform(pairs, lambda p: p["key"]))


def sections_to_map(pairs: Column) -> Column:
    """Pairs -> map; a repeated key keeps its first position and its last value."""
    keys = section_keys(pairs)
    values = F.transform(
        keys, lambda k: F.element_at(F.filter(pairs, lambda p: p["key"] == k), -1)["value"]
    )
    return F.map_from_arrays(keys, values)
