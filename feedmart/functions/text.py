"""Text functions for the source list and the summary's column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the configured source list: runs of space, tab, CR and LF.
URL_SEPARATOR = r"[ \t\r\n]+"

# A per-source summary column: src_<name>_count or src_<name>_count_24.
SOURCE_COLUMN_PATTERN = r"^src_(.+)_count(_24)?$"


def split_urls(text: Column) -> Column:
    """The URLs of a source-list text, in order, empty pieces dropped."""
    return F.filter(F.split(text, URL_SEPARATOR), lambda piece: piece != "")


def source_name(url: Column) -> Column:
    """Name registered for a feed URL: every 'https://' and then every 'www.' removed,
    case-sensitively, then the text before the first '.' (all of it if none)."""
    stripped = F.replace(F.replace(url, F.lit("https://"), F.lit("")), F.lit("www."), F.lit(""))
    return F.split_part(stripped, F.lit("."), F.lit(1))


def column_base(name: Column) -> Column:
    """Lower-cased name with every code point outside a-z, 0-9 and _ replaced by one _."""
    return F.regexp_replace(F.lower(name), r"[^a-z0-9_]", "_")


def stored_source(column_name: Column) -> Column:
    """The <name> of a src_<name>_count or src_<name>_count_24 column, NULL otherwise."""
    piece = F.regexp_extract(column_name, SOURCE_COLUMN_PATTERN, 1)
    return F.when(column_name.rlike(SOURCE_COLUMN_PATTERN), piece)


def is_recent_column(column_name: Column) -> Column:
    return F.regexp_extract(column_name, SOURCE_COLUMN_PATTERN, 2) == "_24"


def has_text(col: Column) -> Column:
    """NULL and the empty string both mean 'none'."""
    return F.nullif(col, F.lit("")).isNotNull()
