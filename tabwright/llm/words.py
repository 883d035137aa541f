"""How the text operators cut words: ASCII letters lower-cased, everything else as it is."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value

#: What stands between alphanumeric words: every ASCII character but digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_WORDS_ONLY = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(_LOWER)


def word_array(text: Column) -> Column:
    """Lower-cased alphanumeric words of a text; null gives no words."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, NOT_WORD, -1), ""), F.array().cast("array<string>"))


def spaced_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text, cut at ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def alnum_words(text: str | None) -> list[bytes]:
    """The words of :func:`word_array` as UTF-8, for code inside a task."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS_ONLY).split()


ship_by_value(__name__)
