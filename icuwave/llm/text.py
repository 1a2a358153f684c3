"""Column expressions and array helpers that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, so the result does not depend on a locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_words(text: Column) -> Column:
    """The words of a text in order, none for a null text."""
    inner = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_BREAKS))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it.

    Without this the planner may copy a long expression into a function that runs per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def id_remainder(row_id: Column, divisor: int) -> Column:
    """``crc32`` of the id's decimal text modulo ``divisor``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(row_id.cast("string"), F.lit("")).cast("binary")),
                  F.lit(divisor))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates ``values[s:s + n]`` for each pair of start and length."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(ends[-1])]


_TABLE = np.full(256, 0, np.uint8)
_TABLE[:] = np.arange(256)
_TABLE[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[32, 9, 10, 11, 12, 13]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (finaliser with two multiplications)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of many texts, and the number of words of each text.

    Words are read as little-endian chunks of eight bytes that are folded one after the other, so
    the loop runs over the chunks of the longest word and not over words.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    # Every text ends in a break, so no word runs over into the next text.
    data = _TABLE[np.frombuffer(b" ".join(raw) + b" " * 9, np.uint8)]
    brk = _BREAK[data]
    edge = np.flatnonzero(np.diff(brk.astype(np.int8), prepend=np.int8(1)))
    start, end = edge[0::2], edge[1::2]
    text_end = np.cumsum([len(r) + 1 for r in raw])
    per_text = np.diff(np.searchsorted(start, text_end), prepend=0)
    size = end - start
    h = mix(size.astype(np.uint64) + _ODD)
    live = np.arange(len(start))
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    at = 0
    while len(live):
        left = size[live] - at
        chunk = np.ascontiguousarray(eight[start[live] + at]).view("<u8")[:, 0]
        cut = np.uint64(8) * np.clip(8 - left, 0, 7).astype(np.uint64)
        chunk = (chunk << cut) >> cut
        h[live] = mix(h[live] * _ODD + chunk)
        live = live[left > 8]
        at += 8
    return h, per_text
