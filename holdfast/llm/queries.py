"""Queries that run the LLM operators on the ``documents`` and ``labels`` Parquet tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` is the warehouse directory. Text and
token ids are returned as hashes, which is enough to compare runs. Vocabularies are loaded from the
directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    try_element_at,
    zeroifnull,
)

from holdfast.llm.bpe import encode_documents
from holdfast.llm.corpus import KEY, row_key, text_or_empty, split_words
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import assess_quality
from holdfast.llm.secret_scan import EXAMPLE, LIVE, scan_secrets
from holdfast.llm.simhash import find_near_duplicates
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.token_store import read_token_store, write_token_store
from holdfast.llm.toxicity import fit_toxicity_model, score_toxicity
from holdfast.llm.vocabulary import Vocabulary, vocabulary_path
from holdfast.sources.storage import Location, new_scratch_path
from holdfast.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

SEQUENCE_END_ID = 1
STORE_END_ID = 2

# A single Parquet file in this size range benefits from several tasks, but Spark rarely splits it.
_UNSPLIT_FILE_BYTES = range(2**22, 2**27)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    location = Location(spark, table_path(data_dir, "documents"))
    docs = spark.read.parquet(location.path)
    if location.is_file() and location.file_size() in _UNSPLIT_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, filter decision and per-rule votes."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    votes = array_join(col("votes").cast("array<string>"), " ").alias("votes")
    quality_df = assess_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability", votes
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build sequences of up to 2,048 tokens, each with a checksum of its ``ids``.

    Each sequence holds a single document chunk, so ``offset`` is always 0.
    """
    vocabulary = Vocabulary.from_json(vocabulary_path(TOKENIZER_FILE))
    return pack_documents(docs, vocabulary, SEQUENCE_END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from training sequences to document chunks."""
    return training_sequences(read_documents(spark, data_dir)).drop("ids")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(vocabulary_path(RANK_FILE))
    encoded_df = encode_documents(
        read_documents(spark, data_dir), vocabulary, decode_again=True
    )
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("content", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1))).cast("long").alias("last_offset"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    docs = read_documents(spark, data_dir)
    hash_df = docs.select(
        row_key(), sha2(text_or_empty(), 256).alias("text_sha256")
    ).distinct()
    return find_exact_duplicates(docs).join(hash_df, KEY).drop(KEY)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document, treating sources as owners and documents as repositories."""

    def filter_findings(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in ("assign", "access", "hex")],
        sha2(format_findings(filter_findings("base", True)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
        *[count_findings("verdict", verdict) for verdict in (LIVE, EXAMPLE)],
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and score every document's severity."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_model(docs, read_labels(spark, data_dir)))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a bit-packed token store and summarize each document read back."""
    path = new_scratch_path(spark, "token-store")
    vocabulary = Vocabulary.from_json(vocabulary_path(TOKENIZER_FILE))
    write_token_store(read_documents(spark, data_dir), path, vocabulary, STORE_END_ID)
    tokens_df = read_token_store(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate group."""
    hex_hash = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_hash
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    remaining_text = concat_ws(" ", split_words("text"))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )
