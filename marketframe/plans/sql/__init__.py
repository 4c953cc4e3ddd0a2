"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

The statements favor clarity over scalability, and the tests compare each job's output against
its reference query. A `$name` placeholder in a file expands to the statement in `name.sql`.
"""

from importlib import resources
from string import Template


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Render a SQL statement, recursively inlining its dependencies as subqueries."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
    subqueries = {
        dependency: f"(\n{render_statement(dependency)})"
        for dependency in template.get_identifiers()
    }
    return template.substitute(subqueries)
