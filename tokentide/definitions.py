"""Reference SQL definitions for each query.

The ``sql`` directory next to a query's code holds a plain, unoptimised DuckDB implementation that
reads the extracts as views. It documents the metric, and the tests compare the Spark job's output
against it. A statement can include another with a ``${name}`` placeholder.
"""

from pathlib import Path
from string import Template


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its includes as subqueries."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: f"(\n{load_sql(include)})" for include in template.get_identifiers()}
    )
