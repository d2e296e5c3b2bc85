"""What plain DuckDB SQL can state of the corpus queries, over a view named ``documents``.

The statements favour the obvious form over speed, and the tests compare the queries with them.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """The text of ``NAME.sql``."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
