"""Definitions of document text, words and row keys shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.shuffles import broadcast_if_small, store

WHITESPACE = r"\x20\x09-\x0D"

KEY = "row_key"
KEY_FIELD = f"{KEY} struct<doc_id: long, text_tag: long>"

# Caps the size of the arrays used to expand a key, however many duplicate rows it has.
_RUN_ROWS = 2**16


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of the text.

    The hash distinguishes rows that share an id. Duplicate rows (same id and text) share a key.
    """
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_tag")).alias(KEY)


def doc_id_from_key() -> Column:
    return col(KEY)["doc_id"].alias("doc_id")


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITESPACE}]+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def update_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Replace the text of the ``changed`` rows and update ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", when(changed, text).otherwise(col("text")))
    if "n_chars" not in docs.columns:
        return updated
    length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
    return updated.withColumn(
        "n_chars", when(changed, length).otherwise(col("n_chars"))
    )


def expand_duplicate_rows(decisions: DataFrame, stays: Column) -> DataFrame:
    """Expand each key into ``n_rows`` rows, one per input row, marking at most one as ``kept``."""
    runs = decisions.withColumn(
        "run", explode(sequence(lit(1), "n_rows", lit(_RUN_ROWS)))
    )
    run_end = least(col("run") + (_RUN_ROWS - 1), "n_rows")
    expanded = runs.withColumn("repeat", explode(sequence("run", run_end)))
    return expanded.withColumn("kept", stays & (col("repeat") == 1))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in the output of ``expand_duplicate_rows``."""
    key_column = unique_column_name(docs, KEY)
    affected_keys = store(
        decisions.filter(col("repeat") == 1)
        .filter(~col("kept") | (col("n_rows") > 1))
        .select(col(KEY).alias(key_column), "kept")
    )
    join_condition = row_key() == col(key_column)
    unaffected = docs.join(
        broadcast_if_small(affected_keys.select(key_column)),
        join_condition,
        "left_anti",
    )
    duplicate_keys = affected_keys.filter("kept").select(key_column)
    if duplicate_keys.isEmpty():
        return unaffected
    deduplicated = docs.join(
        broadcast_if_small(duplicate_keys), join_condition
    ).dropDuplicates([key_column])
    return unaffected.union(deduplicated.drop(key_column))
