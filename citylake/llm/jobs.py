"""One entry point per operator: a function of ``(spark, source_dir)`` that applies it to a
whole table of the corpus folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import alignment, bpe, chat, jaccard, language, packing, quality, secrets, simhash, topk, toxicity, warc


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicate_groups(_table(spark, source_dir, "documents"), shingle=4, max_bits=4)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that training never sees.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = language.id_remainder(4) == 2
    model = language.train_language_model(docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("label")))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and verdict of every document; its source is its host."""
    verdicts = quality.quality_verdicts(_table(spark, source_dir, "documents"), host="source")
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every string in the documents that looks like a credential, with the forest's verdict."""
    trees = secrets.train_forest(secrets.labelled_findings(spark))
    return secrets.find_secrets(_table(spark, source_dir, "documents"), trees)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's tokens, and of the text that they decode to."""
    return bpe.round_trip_digests(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth that training never sees.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = language.id_remainder(5) == 0
    model = toxicity.train_toxicity_model(docs, _table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture index of all pages after a round trip through WARC files."""
    index = warc.archive_pages(_table(spark, source_dir, "pages"), min_revisit_bytes=0)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations' turns with their recovered roles, in canonical form."""
    return chat.format_conversations(_table(spark, source_dir, "conversations"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_k(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = _table(spark, source_dir, "documents")
    return alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their distinct 3-word shingles."""
    return jaccard.similar_documents(_table(spark, source_dir, "documents"), n=3, percent=90)
