
"""Query plans: staging loads, landing-folder loads, the typed model, checks and reports.

Some queries have a DuckDB-dialect SQL statement of what they return, kept as
``.sql`` files beside this code and read with ``reference_sql``.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """The SQL text of ``name``.sql in this folder."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
