"""Jobs over the corpus tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (byte_pairs, fill_middle, fuzzy_lines, quality_votes, sequence_packing, shards, simhash_groups,
                           source_mix, text_tries, token_counts, token_files, vector_codes, vector_search)
from tradelens.llm.storage import new_folder, read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and tell where each lies."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder)


def unigram_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id and n_tokens of every document under a unigram vocabulary."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", token_counts.token_count("text", tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards of equal row counts."""
    return shards.document_places(read_table(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with one occurrence left of lines that repeat exactly or nearly."""
    return fuzzy_lines.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def source_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mix.mix_report(read_table(spark, base_dir, "documents"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector against all others."""
    vectors = vector_search.scaled_vectors(read_table(spark, base_dir, "embeddings"))
    return vector_search.top_products(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by merge ranks, decode it, and return digests of both."""
    return byte_pairs.coding_digest(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third, by its id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_voters(spark: SparkSession, base_dir: str) -> quality_votes.Voters:
    """A classifier from the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_votes.train(read_table(spark, base_dir, "documents"), labels)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality_votes.score_quality(docs, quality_voters(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_text_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of the rows with the same text stays."""
    return text_tries.exact_duplicates(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token ids, packed into as few sequences of 1,024 tokens as possible."""
    return sequence_packing.packing_digest(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def middle_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example."""
    return fill_middle.middle_digest(read_table(spark, base_dir, "documents"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 16-byte code for every vector, and how far it is off."""
    return vector_codes.code_report(read_table(spark, base_dir, "embeddings"))
