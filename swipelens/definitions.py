"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each file lives in the ``sql`` directory of the package that implements the query. They are written
for clarity rather than scale, and the tests validate the Spark jobs against them. A ``${name}``
placeholder expands to the SQL definition with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8").strip())
    subqueries = {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES
