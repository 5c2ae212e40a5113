"""From raw documents to token ids: low-quality documents go, then repeated lines and near
duplicates; the sources are mixed to their target weights, and the texts are encoded.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. It works on all that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import byte_pairs, fuzzy_lines, quality_votes, queries, simhash_groups, source_mix
from tradelens.llm.storage import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality_votes.score_quality(rows, queries.quality_voters(spark, base_dir)).where("score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one occurrence of each line that repeats exactly or nearly."""
    return fuzzy_lines.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash_groups.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return source_mix.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, in place of the text."""
    encoded = byte_pairs.encode_texts(docs, queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), "stage")
    return docs
