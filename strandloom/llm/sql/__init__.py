"""Reference DuckDB SQL for the corpus queries. Tests run it over a ``documents`` view to get expected results."""

from pathlib import Path


def load_sql(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text()
