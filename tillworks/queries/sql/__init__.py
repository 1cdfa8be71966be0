"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour simplicity over scalability, which makes them an independent check on the
Spark code and a compact specification of it. Each file is named after its query and may use the
common table expressions (CTEs) in ``_shared.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs so ``statement`` runs against views named after the source tables."""
    return f"{_SQL_DIR.joinpath('_shared.sql').read_text('utf-8')}\nSELECT * FROM (\n{statement}\n)"


def load_statements() -> dict[str, str]:
    """Load all available SQL statements with the shared CTEs prepended, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
