"""DuckDB reference queries for the corpus jobs, as far as SQL can express them. Tests compare job output to these."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a SQL statement that runs against views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
