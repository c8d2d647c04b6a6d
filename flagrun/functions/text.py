"""Name keys, slugs, URL encoding and small HTML extraction helpers."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space at either end of a name: Unicode spaces, tabs, no-break spaces and
# the ASCII separator controls, as Python's str.strip() removes them.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def career_key(c: Column) -> Column:
    """Career and team grouping key: stripped, then lower-cased."""
    return F.lower(strip_ws(c))


def batch_key(c: Column) -> Column:
    """Batch grouping key: lower-cased only, so trailing spaces stay distinct."""
    return F.lower(c)


def capitalise(c: Column) -> Column:
    """First character upper-case, the rest lower-case (team labels such as ``Red``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def map_slug(name: Column, width: int = 31) -> Column:
    """File-safe report slug: spaces and '/' become '_', cut to ``width`` characters."""
    return F.substring(F.translate(name, " /", "__"), 1, width)


def percent_encode(c: Column) -> Column:
    """Percent-encode UTF-8 bytes, keeping letters, digits and ``_ . - ~ /``.

    Spark's ``url_encode`` is form encoding (space as ``+``, ``*`` kept, ``~`` and
    ``/`` escaped); the four replacements turn it into path encoding.  A literal
    ``+`` is already ``%2B`` before the first replacement runs.
    """
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def strip_tags(c: Column) -> Column:
    """Drop markup tags, keeping the text between them."""
    return F.regexp_replace(c, r"<[^>]*>", "")


@F.pandas_udf(T.StringType())
def unescape_html(texts: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric), batch by batch."""
    return texts.map(lambda t: None if t is None else html.unescape(t))


def class_pattern(tag: str, css_class: str) -> str:
    """Regex for an opening ``tag`` whose class list contains ``css_class``."""
    return (rf'(?is)<{tag}\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?{css_class}(?:\s[^"]*)?"[^>]*>')
