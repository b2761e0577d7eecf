"""The chain from documents to training sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_sequences_are_grouped_by_length(spark, medium_dir):
    sequences = corpus_pipeline.run(spark, medium_dir)
    files = sequences.groupBy(F.input_file_name()).agg(F.collect_set("length").alias("lengths")).collect()
    assert all(len(r.lengths) == 1 for r in files)
    assert len({r.lengths[0] for r in files}) > 1
    assert sequences.where(F.octet_length("ids") != 4 * F.col("length")).count() == 0
