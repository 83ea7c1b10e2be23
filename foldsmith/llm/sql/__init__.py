"""DuckDB SQL reference implementations used to independently verify some of the corpus jobs."""

from __future__ import annotations

from importlib import resources


def load_corpus_sql(name: str) -> str:
    """Return the contents of `<name>.sql` from this package."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
