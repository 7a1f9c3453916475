"""The jobs of this folder over a folder of tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.llm import collocations as phrases
from playcat.llm import (
    embeddings,
    language,
    ngram_join,
    packing,
    quality,
    records,
    search,
    substrings,
    suffixes,
    tokens,
    urls,
)
from playcat.session import checkpoint_dir, scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-wise tokenizer in the folder that TOKENIZER_DIR names, on the driver and on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 20-word passages that start earlier elsewhere: word counts and a digest of what is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substrings.remove_repeated_passages(docs, window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(language.learnable()))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (~language.learnable()).alias("held_out"), "lang_pred", "score", "ambiguous")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their 4-word runs."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"), n=4, per_cent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document's token ids in training sequences of 4096."""
    docs = _table(spark, tables_dir, "documents")
    pieces = tokens.token_pieces(docs, tokenizer_file(), end_id=1, longest=4096)
    known = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    checkpoint_dir(spark)
    return packing.pack(known.checkpoint(), ["doc_id", "piece"], capacity=4096)


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records and return what the files hold, document by document."""
    folder = scratch_path(spark, "token-records")
    records.write_records(_table(spark, tables_dir, "documents"), folder, tokenizer_file(), end_id=1)
    return records.read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = tokens.encode_texts(_table(spark, tables_dir, "documents"), tokenizer_file())
    decoded = tokens.decode_ids(encoded, tokenizer_file(), text_col="decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)


def shared_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that a document with a smaller id holds: counts and a digest."""
    kept = suffixes.remove_shared_strings(_table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url by four rules, and by links between hosts where none fits."""
    rules = spark.sql(
        """SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow') AS rules (host, path, verdict)"""
    )
    return urls.judge_urls(_table(spark, tables_dir, "pages"), rules)


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for the whole text of every document whose id is divisible by 100."""
    docs = _table(spark, tables_dir, "documents")
    return search.search(docs, docs.where("doc_id % 100 = 0"), k=10)


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is as usual in its language and source."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.mine_collocations(_table(spark, tables_dir, "documents"))
