"""Reference implementations of the jobs in plain DuckDB SQL.

Each query lives in the ``sql`` directory next to its job, assumes the default settings, and is
written for clarity rather than scale. ``terms.sql`` defines the shared views.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def inline_shared_views(query: str) -> str:
    """Prepend the shared view definitions so the query depends only on the source tables."""
    shared_views = (_PACKAGE_DIR / "plans" / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_views}SELECT * FROM (\n{query}\n)"


def load_standalone_sql() -> dict[str, str]:
    """Return self-contained queries over the source tables, keyed by job name."""
    paths = sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))
    return {
        path.stem: inline_shared_views(path.read_text(encoding="utf-8"))
        for path in paths
    }
