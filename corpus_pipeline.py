"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse directory. All stages
except the last preserve the input columns, regardless of their names.

Every stage processes long texts without truncation, treats null text as empty, accepts null and
duplicate ids, and returns empty output for empty input. Texts with no words are deduplicated to a
single row, which becomes a sequence containing only the EOS token. Duplicate rows are also reduced
to one. Null ids rank last when breaking ties.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.exact_dedup import drop_exact_duplicates
from holdfast.llm.queries import read_documents, read_labels, training_sequences
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.shuffles import interim_tables
from holdfast.llm.simhash import SimHashConfig, drop_near_duplicates
from holdfast.llm.toxicity import drop_toxic, fit_toxicity_model
from holdfast.session import get_or_create_session
from holdfast.sources.storage import Location


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model fitted on the warehouse labels; a no-op without labels."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_labels(spark, sf_dir)))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def without_live_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact credentials that appear in only a few sources. No rows are dropped."""
    return redact_secrets(docs)


def as_training_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Split each document's tokens into sequences with power-of-two lengths, up to 2,048."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("secret_scans", without_live_secrets),
    ("packing", as_training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with interim_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so it survives cleanup of the intermediate tables.
        return last_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write training sequences for a warehouse's documents, partitioned by sequence length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(arguments)

    spark = get_or_create_session("corpus pipeline")
    # Fail fast: the writer would only reject an existing path after all stages have run.
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists; choose a new folder")
    run(spark, args.warehouse).write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
