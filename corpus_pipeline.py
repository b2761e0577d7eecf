"""From raw documents to training sequences: filter by quality, drop near-duplicates, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.llm import packing, quality_model, quality_rules, simhash
from clickpath.llm.queries import WORD_TOKENIZER, documents, quality_classifier
from clickpath.llm.storage import shared_path, stored
from clickpath.llm.word_ids import tokenizer_file


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the corpus's labels, finds good."""
    return quality_model.keep_good(docs, quality_classifier(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as training sequences of token ids."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again.

    The training sequences are written by length, so that each file gives batches without padding.
    """
    docs = documents(spark, sf_dir)
    *filters, (_, pack) = STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    sequences = pack(spark, docs, sf_dir)
    path = shared_path(spark, "sequences")
    packing.write_batches_by_length(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)
