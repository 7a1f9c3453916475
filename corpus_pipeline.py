"""From raw documents to packed training sequences: language, near copies, repeated passages, packing.

Every stage takes all documents that the one before it kept, and is written as
a table before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.llm import language, ngram_join, packing, substrings, tokens
from playcat.llm.graph import small_side
from playcat.llm.queries import tokenizer_file
from playcat.session import checkpoint_dir, scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels teach, labelled with it.

    Texts that are null or without a letter go. Without any label no language is known, so all documents go.
    """
    found = language.identify_language(docs, language.train(docs))
    kept = found.where(F.col("lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: five-word runs, 80 % or more of them shared.

    Of a group, one row stays: the first in the table of those with the smallest id. Rows that share an id but
    not their text are different documents. Those without an id stay, for nothing can tell which came first.

    Rows are told by what they hold, for a table read twice may be cut into other partitions the second time.
    """
    checkpoint_dir(spark)
    key = max(docs.columns, key=len) + "_key"  # no other column has this name
    known = docs.where("doc_id is not null").withColumn(key, F.xxhash64("doc_id", "text"))
    numbered = known.select("doc_id", F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = ngram_join.near_duplicates(known, key, n=5, per_cent=80).select(F.col(key).alias("key"), "component_id").distinct()
    first = numbered.join(groups, "key").groupBy("component_id").agg(F.min_by("key", F.struct("doc_id", "row")).alias("key"))
    rows = numbered.groupBy("key").agg(F.count("*").alias("rows")).join(first, "key", "left_semi").checkpoint()
    chosen = rows.select(F.col("key").alias(key), F.col("rows").alias(f"{key}_rows"))
    chosen = known.join(small_side(chosen), key).select(*docs.columns, key, f"{key}_rows")
    repeated = chosen.where(f"`{key}_rows` > 1").dropDuplicates([key, "doc_id", "text"])
    kept = chosen.where(f"`{key}_rows` = 1").union(repeated)
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 20-word passages that start earlier elsewhere; those with nothing left go."""
    found = substrings.remove_repeated_passages(docs, window=20, keep_space=True)
    left = found.where("n_removed < n_words").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, each piece with its place in a training sequence of 4096."""
    checkpoint_dir(spark)
    pieces = tokens.token_pieces(docs, tokenizer_file(), end_id=1, longest=4096).checkpoint()
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    places = packing.pack(pieces.select("row", "length"), ["row"], capacity=4096)
    return pieces.join(places.drop("length"), "row").drop("row")


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's table lies under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
