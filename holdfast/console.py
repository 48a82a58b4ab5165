"""Console output helpers for jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def show(title: str, df: DataFrame, n_rows: int = PREVIEW_ROWS) -> None:
    """Print a title and the first rows of a DataFrame without truncating values."""
    print(title)
    df.show(n_rows, truncate=False)


def show_rows(title: str, rows: Sequence[Mapping[str, object]]) -> None:
    """Print a title and in-memory rows as a table, like ``show``."""
    lines = [list(rows[0]), *([str(value) for value in row.values()] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    print(
        title,
        *(f"|{'|'.join(map(str.ljust, line, widths))}|" for line in lines),
        sep="\n",
    )


def show_shape(title: str, df: DataFrame) -> None:
    print(f"{title}: {df.count():,} rows, {len(df.columns)} columns")
