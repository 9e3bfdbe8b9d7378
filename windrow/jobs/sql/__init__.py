"""Reference DuckDB SQL statements that define each job's expected output for the tests."""

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference statement."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_VIEWS)


def load_statement(name: str) -> str:
    """Load a job's SQL statement, ready to run against views named after the input tables."""
    return with_shared_views(_text(name))


def with_shared_views(sql: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    return f"{_text(_SHARED_VIEWS)}SELECT * FROM (\n{sql}\n)"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
