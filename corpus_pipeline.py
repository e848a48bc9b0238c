"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns. See each stage's underlying operator for how it
handles null text, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabseries.llm.decontamination import remove_contamination
from tabseries.llm.jaccard import drop_near_duplicates
from tabseries.llm.jobs import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    read_documents,
    build_training_pieces,
)
from tabseries.llm.packing import pack_pieces
from tabseries.llm.pii import redact_pii
from tabseries.llm.quality import filter_by_quality
from tabseries.llm.runtime import materialize_and_cleanup
from tabseries.session import build_session


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop short, repetitive or heavily filtered documents."""
    return _update_char_count(filter_by_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap; strip matching passages from the rest."""
    return _update_char_count(
        remove_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return _update_char_count(redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with `documents` and `benchmark`"
    )
    parser.add_argument(
        "--result", required=True, help="a new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.result)
