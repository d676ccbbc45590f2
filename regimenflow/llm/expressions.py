"""Column expressions over words, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, functions as F

SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas in ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def window_hashes(items: Column, offsets: Sequence[int]) -> Column:
    """One hash per window of ``items``, over the elements at ``offsets`` from its start.

    ``items`` must be bound by ``let``. Shorter arrays have no window.
    """
    span = max(offsets) + 1
    starts = F.when(F.size(items) >= span, F.sequence(F.lit(0), F.size(items) - span)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(items, i + k) for k in offsets)))
