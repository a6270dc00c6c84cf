"""Text expressions: tokens, hashtags and whole-word matching.

All of them run inside the JVM (``java.util.regex``), so they stay in
whole-stage code generation and never move rows to Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word character for whole-word tests: a Unicode letter, digit or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"

#: A hashtag: '#' at the text start or after whitespace, then one or more
#: word characters.  Group 1 is the tag without '#'.
HASHTAG_PATTERN = r"(?:^|\s)#([\p{L}\p{N}_]+)"

#: What the original job counted as hashtags: whitespace runs followed by '#'.
LITERAL_HASHTAG_PATTERN = r"\s+#"


def tokens(text: Column) -> Column:
    """Lower-cased text split on the single space character only."""
    return F.split(F.lower(text), " ")


def hashtag_count_literal(text: Column) -> Column:
    """Places where whitespace is directly followed by '#'.

    A tag at the very start is missed and a bare ``' # '`` counts; NULL text
    gives NULL.
    """
    return F.regexp_count(text, F.lit(LITERAL_HASHTAG_PATTERN))


def hashtags(text: Column) -> Column:
    """Tags of the lower-cased text, in order, without '#'; repeats kept.

    NULL text gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PATTERN), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def hashtag_count(text: Column) -> Column:
    """Number of tags found by :func:`hashtags` (0 for NULL text)."""
    return F.size(hashtags(text))


def whole_word_pattern(words: list[str]) -> str:
    """A Java regex matching any of ``words`` with no word character directly
    before or after.  Longer words come first in the alternation, so at any
    position the longest name wins and matches never overlap.
    """
    ordered = sorted(set(words), key=lambda w: (-len(w), w))
    alternatives = "|".join(re.escape(w) for w in ordered)
    return rf"(?<!{WORD_CHAR})({alternatives})(?!{WORD_CHAR})"


def contains_word(text: Column, word: str) -> Column:
    """True when lower(text) contains ``word`` as a whole word (NULL text: false)."""
    return F.coalesce(F.lower(text).rlike(whole_word_pattern([word.lower()])), F.lit(False))


def text_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(text)


#: A link: a web address at the text start or after whitespace, up to the next whitespace.
LINK_PATTERN = r"(?<![^ \t\n\r])https?://[^ \t\n\r]+"


def links(text: Column) -> Column:
    """Links of the text as written, in order; repeats kept."""
    return F.regexp_extract_all(text, F.lit(LINK_PATTERN), F.lit(0))


def without_links(text: Column) -> Column:
    """The text with its links taken out."""
    return F.regexp_replace(text, LINK_PATTERN, "")


def words(text: Column) -> Column:
    """Longest runs of word characters in the lower-cased text, in order; repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHAR}+"), F.lit(0))
