"""Console sink that prints DataFrames as human-readable tables."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, replace

_ROWS_PER_PAGE = 1000


def _format_page(rows: list[tuple[str, ...]]) -> str:
    widths = [max(map(len, column)) for column in zip(*rows)]
    separator = f"+{'+'.join('-' * width for width in widths)}+"
    header, *body = (f"|{'|'.join(map(str.ljust, row, widths))}|" for row in rows)
    return "\n".join([separator, header, separator, *body, separator])


def print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print all rows, or at most `limit`, without truncating values. Rows are fetched one partition at a time."""
    string_cols = (
        coalesce(make_valid_utf8(df[name].cast("string")), lit("NULL"))
        for name in df.columns
    )
    formatted_df = df.select(
        *(replace(col, lit("\n"), lit(r"\n")) for col in string_cols)
    )
    pages = batched(
        (
            formatted_df if limit is None else formatted_df.limit(limit)
        ).toLocalIterator(),
        _ROWS_PER_PAGE,
    )
    print(_format_page([tuple(df.columns), *next(pages, ())]), flush=True)
    for page in pages:
        print(_format_page([tuple(df.columns), *page]), flush=True)
