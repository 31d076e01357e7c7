"""Small catalogues brought to the driver only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame


class CatalogueTooLarge(ValueError):
    """A catalogue exceeded the size allowed for inlining into expressions."""


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """All rows of ``df`` if there are at most ``max_rows``, else ``None``.

    Only ``max_rows + 1`` rows are ever fetched, so the check itself is bounded.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def bounded_pairs(df: DataFrame, key: str, value: str, max_rows: int) -> dict[str, str]:
    rows = bounded_rows(df.select(key, value), max_rows)
    if rows is None:
        raise CatalogueTooLarge(f"more than {max_rows} rows in lookup {key}->{value}")
    return {r[0]: r[1] for r in rows}


def bounded_values(df: DataFrame, column: str, max_rows: int) -> list:
    rows = bounded_rows(df.select(column), max_rows)
    if rows is None:
        raise CatalogueTooLarge(f"more than {max_rows} values in {column}")
    return [r[0] for r in rows]
