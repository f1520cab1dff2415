"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each job's SQL lives beside this module as ``<job>.sql``. A file may use the
typed survey table through the placeholder ``{{survey_ingest}}``, which is
replaced by the survey ingest SQL as a subquery. The SQL runs over the raw
tables registered as views under their own names; tests compare each job
with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, with placeholders filled, or None if it has none."""
    path = _HERE / f"{name}.sql"
    if not path.exists():
        return None
    text = path.read_text()
    if "{{survey_ingest}}" in text:
        text = text.replace("{{survey_ingest}}", (_HERE / "survey_ingest.sql").read_text())
    return text
