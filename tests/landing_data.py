"""Where the tests find landing tables, and DuckDB views over them."""

from __future__ import annotations

import os

from martlane.schemas import ENTITIES


def data_dir(scale: str) -> str:
    """The landing folder of one scale (or 'odd'), under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str):
    """A DuckDB connection with one view per landing table."""
    import duckdb

    con = duckdb.connect()
    for e in ENTITIES:
        con.execute(f"CREATE VIEW {e.name} AS SELECT * FROM read_parquet('{root}/{e.name}.parquet')")
    return con
