"""Text expressions: NULL handling, HTML escaping, color and selector rules.

All are built-in Spark expressions (they stay inside whole-stage codegen),
except ``normal_form``, which needs Unicode normalization and runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A well-formed color: '#' followed by exactly six hexadecimal digits, either case.
HEX_COLOR_PATTERN = r"^#[0-9A-Fa-f]{6}\z"

# Characters that inject markup when printed raw, with their entity forms.
# '&' must be replaced first so that the other entities are not escaped twice.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]

# Any of the characters above makes a text hazardous when printed raw.
MARKUP_HAZARD_PATTERN = "[&<>\"']"

# A CSS class selector breaks when it is empty, starts with a digit or with '-' and
# a digit, or contains a character other than ASCII letters, digits, '-', '_' or
# non-ASCII characters.
BAD_SELECTOR_PATTERN = r"^[0-9]|^-[0-9]|[^A-Za-z0-9_\-\x{80}-\x{10FFFF}]"

# The placeholder the raw style template substitutes with the color.
COLOR_TOKEN = "#COLOR#"


def blank_to_null(c: Column) -> Column:
    """The empty string counts as NULL."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def text_or_empty(c: Column) -> Column:
    """NULL prints as empty text (string concatenation in Spark would return NULL)."""
    return F.coalesce(c.cast("string"), F.lit(""))


def escape_html(c: Column) -> Column:
    """Escape & < > " ' as entities; NULL stays NULL."""
    out = c
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def is_hex_color(c: Column) -> Column:
    """True for '#rrggbb' (either case); NULL for NULL."""
    return c.rlike(HEX_COLOR_PATTERN)


def has_markup_hazard(c: Column) -> Column:
    return c.rlike(MARKUP_HAZARD_PATTERN)


def is_linkable(url: Column) -> Column:
    """http(s) links, ignoring case, and site-relative paths ('/' not followed by '/')."""
    lowered = F.lower(url)
    return (
        lowered.startswith("http://")
        | lowered.startswith("https://")
        | (url.startswith("/") & ~url.startswith("//"))
    )


def url_kind(url: Column) -> Column:
    """'absolute', 'relative' or 'unsafe' for a non-NULL url; NULL for NULL."""
    lowered = F.lower(url)
    return (
        F.when(url.isNull(), F.lit(None).cast("string"))
        .when(lowered.startswith("http://") | lowered.startswith("https://"), F.lit("absolute"))
        .when(url.startswith("/") & ~url.startswith("//"), F.lit("relative"))
        .otherwise(F.lit("unsafe"))
    )


def _normal_form_text(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """NFC composition, Unicode lower-casing, then outer white space removed and inner runs made one space."""
    return values.map(_normal_form_text)
