"""Reference queries in plain DuckDB SQL that define each Spark job's expected result for the tests.

Each package's `sql` directory has one file per job. The queries favour clarity over performance: they expand every
day and compare every pair. A query can select from another by name. A file that reads from `$1` and `$2` is
a template, which other queries invoke as `FROM name(first, second)`.
"""

import re
from pathlib import Path

_SPEC_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\(([\w, ]+)\))?")


def has_spec(name: str) -> bool:
    """Return whether a SQL spec file exists for `name`."""
    return name in _SPEC_FILES


def spec_sql(name: str) -> str:
    """Build a single SQL statement over the input tables for spec `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{query})" for alias, query in resolve_spec_queries(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def resolve_spec_queries(name: str) -> dict[str, str]:
    """Return the queries for `name` and its transitive dependencies, keyed by alias in dependency order."""
    queries: dict[str, str] = {}

    def register_query(relation: str, *inputs: str) -> str:
        if relation not in _SPEC_FILES:
            return relation
        alias = "__".join([relation, *inputs])
        if alias not in queries:
            template = _SPEC_FILES[relation].read_text(encoding="utf-8")
            query = re.sub(
                r"\$(\d)", lambda placeholder: inputs[int(placeholder[1]) - 1], template
            )
            queries[alias] = _RELATION_PATTERN.sub(resolve_reference, query)
        return alias

    def resolve_reference(match: re.Match) -> str:
        keyword, relation, inputs = match.groups("")
        return (
            f"{keyword} {register_query(relation, *inputs.replace(',', ' ').split())}"
            if relation in _SPEC_FILES
            else match[0]
        )

    register_query(name)
    return queries
