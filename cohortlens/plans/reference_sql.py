"""Reference SQL kept beside the queries it describes.

Each ``sql/<query>.sql`` file states, in portable SQL over the stored tables,
what one query returns.  The files read the typed fact rows as ``facts``
the rows passing either preset's default page filter as ``cohort``, and the
latest row per municipality and fiscal year as ``latest``; ``reference_sql``
prepends them (``sql/fact_rows.sql``, ``sql/default_cohort.sql`` and
``sql/latest_submissions.sql``) so the statement runs on an engine that only has
the raw tables.  Tests run these
statements on DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "cohortlens.plans"
_FRAGMENTS = ("fact_rows", "default_cohort")


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files(_PACKAGE).joinpath("sql")
    out = [p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in out if n not in _FRAGMENTS)


def reference_sql(name: str) -> str:
    """The complete statement for one query, fact typing included."""
    body = _strip_comments(_read(name))
    facts = _strip_comments(_read("fact_rows"))
    cohort = _strip_comments(_read("default_cohort"))
    latest = _strip_comments(_read("latest_submissions"))
    return f"WITH facts AS (\n{facts}\n),\ncohort AS (\n{cohort}\n),\nlatest AS (\n{latest}\n)\nSELECT * FROM (\n{body}\n) AS result"
