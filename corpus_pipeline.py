"""Pipeline from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)``, works on all rows
that the step before it kept, and returns documents again, the last one packed sequences.
``run`` applies them to the ``documents`` table; every step's result is written to the shared
folder and read back, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.llm import packing, quality, secrets, simhash, toxicity
from citylake.llm.jobs import tokenizer_file
from citylake.llm.language import id_remainder
from citylake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model passes; it learns from four fifths of the labels."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(id_remainder(5) != 0)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, labels))


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of good quality, without the lines that their source repeats everywhere."""
    return quality.keep_good_text(docs, host="source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secrets.redact_secrets(docs, secrets.train_forest(secrets.labelled_findings(spark)))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: the token ids of every piece and its place."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
