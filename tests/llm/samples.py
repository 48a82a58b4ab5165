"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from holdfast.sources.tables import create_small_df, table_path

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row_key _row_key _salt address chunk count fingerprint grade ids kept length n_rows n_words "
    "offset owner spans start terms toxic votes words odd.name"
).split()

_STOP_WORDS = "a an as at by in is it of on the to".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su tü ve wa".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank and long texts; null, duplicate and negative IDs; duplicate rows."""
    return [
        (-5, generate_text(1, 40)),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, generate_text(2, 30_000)),
        (6, "x" * 20_000),
        (
            7,
            "naïve 日本語のテキスト 👩‍👩‍👧 é   \nİ ß \x00 <|endoftext|> it's  \r\n\r\n end ",
        ),
        (8, generate_text(3, 60)),
        (8, generate_text(3, 60)),
        (9, generate_text(4, 50)),
        (9, generate_text(5, 50)),
        (10, generate_text(1, 40)),
        (None, generate_text(6, 30)),
        (None, generate_text(4, 50)),
        (None, None),
    ]


def make_corpus_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a three-partition corpus DataFrame with a null ``source`` and colliding columns."""
    docs_df = create_small_df(spark, documents, "doc_id long, text string").repartition(
        3
    )
    metadata_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return docs_df.withColumns(
        metadata_columns | dict.fromkeys(COLLIDING_COLUMNS, lit("mine"))
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row of the selected columns, converting lists to tuples."""
    values = df.select(*columns).toArrow().to_pydict().values()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*values)
    )


def read_sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(table_path(data_dir, "documents"), columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def run_document_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
