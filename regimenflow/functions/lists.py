"""Comma-separated drug, category and sub-category lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import like_escape

# White space trimmed from list items.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
ITEM_SPACE = " \t\n\r\f\x0b"


def trim_item(item: Column) -> Column:
    return F.regexp_replace(item, _EDGE_SPACE, "")


def list_items(text: Column) -> Column:
    """Items of a comma list, each trimmed of white space."""
    return F.transform(F.split(text, ",", -1), trim_item)


def split_rule_items(text: str) -> list[str]:
    return [item.strip(ITEM_SPACE) for item in text.split(",")]


def contains_in_order(outer: Column, inner: Column) -> Column:
    """True when ``outer`` reads: any text, item 1 of ``inner``, any text, ...

    Items are compared as case-sensitive substrings in the inner list's
    order; ``_`` and ``%`` in names are taken literally. ``NAB-X`` thus
    contains ``X``.
    """
    pattern = F.concat(F.lit("%"),
                       F.replace(like_escape(inner), F.lit(","), F.lit("%")),
                       F.lit("%"))
    return F.like(outer, pattern)


def contains_as_set(outer: Column, inner: Column) -> Column:
    """True when every item of ``inner`` equals some item of ``outer``."""
    return F.size(F.array_except(F.split(inner, ","), F.split(outer, ","))) == 0


def item_count(text: Column) -> Column:
    return F.size(F.split(text, ","))
