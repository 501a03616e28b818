"""Text clean-up expressions: white-space trimming, blanks, HTML to text, ASCII scrub."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing white space, Unicode-aware (tabs, newlines, no-break spaces).
_EDGE_WS = r"(?U)^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Trim white space at both ends the way Python's ``str.strip`` does."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when the cell is NULL, empty or only white space."""
    t = trim_ws(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    return blank_to_null(c).isNull()


def strip_final_slash(c: Column) -> Column:
    """Drop one trailing '/', so that 'http://h/c/' and 'http://h/c' compare equal."""
    return F.regexp_replace(c, "/$", "")


@F.pandas_udf(StringType())
def _unescape_entities(s: pd.Series) -> pd.Series:
    # html.unescape knows every HTML5 named reference (including bare '&nbsp'
    # and '&apos;'); no JVM function covers that table.
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def decode_entities(c: Column) -> Column:
    """Decode HTML character references, named and numeric, in Arrow batches."""
    return _unescape_entities(c)


# Anchor elements are replaced by their text; '.' crosses lines.
_ANCHOR = r"(?s)<a [^>]*>(.*?)</a>"
# Any '<' followed by one or more characters other than '<' up to the nearest '>'.
_TAG = r"<[^<]+?>"


def html_to_text(c: Column) -> Column:
    """Plain text of an HTML fragment.

    In order: decode character references, keep only the text of ``<a ...>``
    elements, delete every remaining tag.  Decoding first means that escaped
    markup such as ``&lt;b&gt;`` becomes a tag and is removed too.
    """
    return F.regexp_replace(F.regexp_replace(decode_entities(c), _ANCHOR, "$1"), _TAG, "")


# Anything outside printable ASCII, newline, return and tab.
_NON_PRINTABLE = r"[^ -~\n\r\t]+"


def scrub_ascii(c: Column, max_length: int = 1_000_000) -> Column:
    """Delete characters outside printable ASCII (keeping \\n, \\r, \\t) and cap the length."""
    return F.substring(F.regexp_replace(c, _NON_PRINTABLE, ""), 1, max_length)


def identity_name(c: Column) -> Column:
    """Display name of an identity value: the ``displayName`` of a JSON object, else the text."""
    return F.coalesce(F.get_json_object(c, "$.displayName"), c)


def identity_short_name(c: Column) -> Column:
    """Name of an identity: JSON ``displayName``, else the text before ' <', else the text."""
    plain = F.when(F.instr(c, " <") > 0, F.substring_index(c, " <", 1)).otherwise(c)
    return F.coalesce(F.get_json_object(c, "$.displayName"), plain)


def split_tags(c: Column) -> Column:
    """Tags of a '; '-separated tag field: split on ';', trimmed, empty ones dropped."""
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ";"), lambda t: trim_ws(t))
    return F.filter(parts, lambda t: t != "")


def render_tags(arr: Column) -> Column:
    """Distinct tags sorted ascending (case-sensitive)."""
    return F.array_sort(F.array_distinct(arr))


def fill_template(template: str, values: list[Column]) -> Column:
    """Fill ``{0}``, ``{1}``... placeholders of a template with column values."""
    parts = re.split(r"\{(\d+)\}", template)
    out: list[Column] = []
    for i, part in enumerate(parts):
        if i % 2 == 0:
            if part:
                out.append(F.lit(part))
        else:
            out.append(F.coalesce(values[int(part)], F.lit("")))
    return F.concat(*out) if out else F.lit("")


def title_from_name(c: Column) -> Column:
    """Display title of a column name: '_' becomes a space and each word is capitalised."""
    return F.initcap(F.translate(c, "_", " "))
