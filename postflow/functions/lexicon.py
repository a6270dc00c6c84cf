"""The country lexicon and how texts are matched with it.

The lexicon is a reference list of names (57 today).  The names of a short list
become part of the plan, as an array or one regular expression, so that every
text is matched inside its row.  Long lists are joined instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import tokens, whole_word_pattern

#: Most names that become part of a plan.
INLINE_NAMES = 1000


def is_short(lexicon: DataFrame) -> bool:
    """Whether the names can become part of a plan."""
    return lexicon_names(lexicon).limit(INLINE_NAMES + 1).count() <= INLINE_NAMES


def lexicon_names(lexicon: DataFrame) -> DataFrame:
    """Distinct lower-cased, non-NULL names, one column ``name``."""
    return lexicon.select(F.lower("name").alias("name")).where(F.col("name").isNotNull()).distinct()


def inline_names(lexicon: DataFrame) -> list[str]:
    """The lexicon names as a sorted list."""
    return sorted(r["name"] for r in lexicon_names(lexicon).collect())


def literal_matches(text: Column, names: list[str]) -> Column:
    """Distinct space-separated lower-cased tokens equal to a name, sorted."""
    return F.array_sort(F.array_intersect(tokens(text), F.array(*[F.lit(n) for n in names])))


def whole_word_matches(text: Column, names: list[str]) -> Column:
    """Distinct names found as whole words in lower(text), sorted.

    Longer names are tried first at each position and matches do not
    overlap.  NULL text gives NULL.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(whole_word_pattern(names)), F.lit(1))
    return F.array_sort(F.array_distinct(found))
