"""String normalization helpers for ids, names and flags."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.codes import STATE_TAG


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_flag(text: Column | str) -> Column:
    """Trim spaces from a status or qualifier and uppercase its ASCII letters."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def shorten_site_name(name: Column | str, state_tag: str = STATE_TAG) -> Column:
    """Remove all occurrences of the state tag from a site name."""
    return F.replace(name, F.lit(state_tag), F.lit(""))
