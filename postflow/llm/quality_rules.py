"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text gets a vector of transformed statistics.  For every language and
source, the minimum covariance determinant (MCD) method estimates where
ordinary texts lie: it looks for the share of texts whose covariance matrix
has the smallest determinant, so junk can't pull the estimate towards itself.
A text is rejected if its Mahalanobis distance from that estimate is large.
Few texts tell little about their kind, so each estimate leans on that of its
language, the more the fewer texts it rests on.

Everything runs as DataFrame expressions.  Texts are read once; the repeated
steps only see a few numbers per document, and aggregate them before they are
shuffled, so one source may hold most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.session import prepare, table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"

#: Transformed statistics, each with the least standard deviation that it is
#: given.  Many texts have no symbol or capital at all; without this floor, the
#: first one would be infinitely far away.
STATISTICS = {
    "word_length": 0.35,
    "symbol_share": 0.5,
    "capital_share": 0.5,
    "mark_share": 0.5,
    "repeat_share": 0.6,
}


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        def count(pairs: Column) -> Column:
            starts = F.filter(
                pairs,
                lambda p, i: (F.get(pairs, i - 1)["h"] == p["h"]) | (F.get(pairs, i + 1)["h"] == p["h"]),
            )
            return F.aggregate(
                F.array_sort(F.transform(starts, lambda p: p["at"])),
                F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
                lambda seen: seen["n"],
            )

        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(pairs, count))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(windows, covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, counts of every text, and its transformed statistics."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source",
        F.length(_without(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
            ).alias("by_word"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}", ""))).alias("capitals"),
        (F.length("text") - F.length(_without(F.col("text"), "!?;:()[]{}=+_~^\\/\"'`@"))).alias("marks"),
    ).select("*", "by_word.*")
    per_word = F.greatest("n_words", F.lit(1))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / per_word).alias("word_length"),
        F.log1p(20 * F.col("n_symbols") / per_word).alias("symbol_share"),
        F.log1p(20 * F.col("capitals") / per_word).alias("capital_share"),
        F.log1p(20 * F.col("marks") / per_word).alias("mark_share"),
        F.log1p(20 * F.col("n_repeat_words") / per_word).alias("repeat_share"),
    )


PAIRS = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]


def _moments(rows: DataFrame) -> DataFrame:
    """Per population: number of rows n, means m<i> and covariances c<i><j>."""
    names = list(STATISTICS)
    sums = [F.avg(a).alias(f"m{i}") for i, a in enumerate(names)]
    # The MCD share is free of outliers and so understates the spread; 1.6 makes
    # up for it for normal data.
    sums += [(1.6 * F.covar_pop(names[i], names[j])).alias(f"c{i}{j}") for i, j in PAIRS]
    return rows.groupBy("population").agg(F.count(F.lit(1)).alias("n"), *sums)


def _factors(moments: DataFrame) -> DataFrame:
    """``moments`` with the Cholesky factor l<i><j> of the covariance matrix and the logarithm of its determinant."""
    out = moments
    # The floor keeps the matrix positive definite.
    for j, floor in enumerate(STATISTICS.values()):
        for i in range(j, len(STATISTICS)):
            value = F.col(f"c{i}{j}") + (floor**2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return out.withColumn("log_det", sum(F.log(f"l{i}{i}") for i in range(len(STATISTICS))))


def _lean_on_language(moments: DataFrame, weight: float) -> DataFrame:
    """Moments of the pairs of language and source, as if each had ``weight`` more texts from all of its language.

    A language has a centre of its own however few texts it has, but borrows
    ``weight`` texts' worth of spread from the average language.
    """
    level = F.size(F.from_json("population", "array<string>"))
    languages, pairs = moments.where(level == 1), moments.where(level == 2)
    typical = languages.agg(*((F.sum(F.col("n") * F.col(f"c{i}{j}")) / F.sum("n")).alias(f"t{i}{j}") for i, j in PAIRS))
    own = F.col("n") / (F.col("n") + weight)
    languages = languages.crossJoin(F.broadcast(typical)).select(
        F.col("population").alias("language"), *(F.col(f"m{i}").alias(f"lm{i}") for i in range(len(STATISTICS))),
        *((own * F.col(f"c{i}{j}") + (1 - own) * F.col(f"t{i}{j}")).alias(f"lc{i}{j}") for i, j in PAIRS))
    language = F.to_json(F.array(F.get(F.from_json("population", "array<string>"), F.lit(0))))
    apart = [F.col(f"m{i}") - F.col(f"lm{i}") for i in range(len(STATISTICS))]
    return pairs.withColumn("language", language).join(languages, "language").select(
        "population", *((own * F.col(f"m{i}") + (1 - own) * F.col(f"lm{i}")).alias(f"m{i}") for i in range(len(STATISTICS))),
        *((own * F.col(f"c{i}{j}") + (1 - own) * F.col(f"lc{i}{j}") + own * (1 - own) * apart[i] * apart[j]
           ).alias(f"c{i}{j}") for i, j in PAIRS))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their population's estimate."""
    out = rows.join(estimates, "population", "left")
    for i, name in enumerate(STATISTICS):
        value = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            value = value - F.col(f"l{i}{j}") * F.col(f"y{j}")
        out = out.withColumn(f"y{i}", value / F.col(f"l{i}{i}"))
    distance = sum(F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(STATISTICS)))
    return out.select(*rows.columns, distance.alias("distance"))


def _core(rows: DataFrame, share: float) -> DataFrame:
    """The given share of each population with the smallest distances."""
    limits = rows.groupBy("population").agg(F.percentile_approx("distance", share, 10000).alias("limit"))
    return rows.join(limits, "population").where("distance <= limit").drop("limit")


def judge_texts(docs: DataFrame, share: float = 0.75, cutoff: float = 20.5, language_weight: float = 200) -> DataFrame:
    """doc_id, counts, base_failed, distance and kept for every row of ``docs``.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows.  Other texts are kept if their squared
    distance is at most ``cutoff``, by default the 99.9 % quantile of normal
    data (chi-square with five degrees of freedom).  Every pair of language and
    source (NULL is a value of its own) has its own estimate, in which all texts
    of the language together count like ``language_weight`` further texts.  A
    NULL or empty text fails the base rules.  Repeated rows give repeated rows;
    an empty table gives none.
    """
    prepare(docs.sparkSession)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = text_statistics(docs).withColumn("base_failed", base_failed).withColumn(
        "population", F.to_json(F.array("lang", "source"))).checkpoint()
    populations = F.array(F.to_json(F.array("lang")), "population")
    ordinary = rows.where("NOT base_failed").select(F.explode(populations).alias("population"), *STATISTICS).checkpoint()

    # Start from the middle of each statistic, then concentrate: estimate from
    # the nearest share, measure again, until no determinant falls any more.
    middles = ordinary.groupBy("population").agg(
        *(F.percentile_approx(n, 0.5, 10000).alias(f"mid_{n}") for n in STATISTICS))
    start = sum(((F.col(n) - F.col(f"mid_{n}")) / s) ** 2 for n, s in STATISTICS.items())
    first = ordinary.join(middles, "population").select(*ordinary.columns, start.alias("distance"))
    best = _factors(_moments(_core(first, share))).checkpoint()
    while True:
        new = _factors(_moments(_core(_distances(ordinary, best), share)))
        # Ties can make a share larger and its determinant with it; the smallest one stays.
        new = new.unionByName(best).groupBy("population").agg(
            F.min_by(F.struct(*best.columns[1:]), "log_det").alias("least")).select("population", "least.*").checkpoint()
        fall = new.join(best.select("population", F.col("log_det").alias("before")), "population").agg(
            F.max(F.col("before") - F.col("log_det"))).first()[0]
        best = new
        if fall is None or fall < 0.01:
            break
    judged = _distances(rows, _factors(_lean_on_language(best, language_weight)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base_failed and kept of every document."""
    return judge_texts(table(spark, tables_dir, "documents"))
