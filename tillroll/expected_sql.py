"""DuckDB reference queries that tests use to verify job output.

The queries live in the ``sql`` folder next to the jobs and read the input tables by name. A
``-- uses: a, b`` directive makes queries ``a`` and ``b`` available as CTEs.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("tillroll.plans", "tillroll.streaming")
    for file in files(package).joinpath("sql").iterdir()
}


def has_expected_sql(name: str) -> bool:
    """Return whether a job has a reference query. Approximate and model-based jobs do not."""
    return name in _SQL_FILES


def expected_sql(name: str) -> str:
    """Return a job's reference query with its dependencies included as CTEs."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(query)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{expected_sql(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
