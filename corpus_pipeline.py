"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

Each stage takes the documents that the stage before it left.  All but the
last return the columns of ``documents``.  Verdicts hold for single rows, also
where rows share an id or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.config import new_run_dir
from postflow.llm.decontamination import find_leaks
from postflow.llm.pieces import default_model, encode_texts
from postflow.llm.quality_rules import judge_texts
from postflow.llm.repeats import as_text, remove_repeats
from postflow.llm.session import table
from postflow.llm.simhash import near_duplicate_groups


def _row_key() -> Column:
    """Tells rows apart by all that verdicts depend on; sorts by id, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), "lang", "source")


def _with_keys(docs: DataFrame, key: Column, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is a doc_id of ``found``, or isn't (``left_anti``)."""
    wanted = found.select(F.col("doc_id").alias("wanted")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    return rows.join(wanted, F.col("key") == F.col("wanted"), how).select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _with_keys(docs, _row_key(), judge_texts(docs.withColumn("doc_id", _row_key())).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, once."""
    groups = near_duplicate_groups(docs.withColumn("doc_id", _row_key()), shingle_words=4, max_bits=4)
    kept = _with_keys(docs, _row_key(), groups.where("doc_id = component_id"))
    return kept.select(F.struct(*docs.columns).alias("row"), _row_key().alias("key")).dropDuplicates(["key"]).select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that an earlier one has."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]).alias("rest")
    found = remove_repeats(docs.select("doc_id", "text", rest), carry=("rest",)).withColumn("text", as_text("kept"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    text = F.xxhash64("text")  # equal texts hold the same items
    leaks = find_leaks(docs.withColumn("doc_id", text), table(spark, tables_dir, "benchmark"))
    return _with_keys(docs, text, leaks, "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token_ids (little-endian unsigned 32-bit integers), n_tokens, and the text they decode to."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
