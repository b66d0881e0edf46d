"""DuckDB SQL stating what each query returns, over the pipeline's tables registered as views
under their own names. One file per query, named for the query. Used by the tests to check the
Spark plans against an independent engine."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
