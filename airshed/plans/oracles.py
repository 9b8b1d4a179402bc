"""DuckDB reference SQL for the queries whose result can be stated exactly.

Each ``sql/<query>.sql`` file computes one query over the landed tables
(registered as views under their table names).  Shared steps live in their own
files (for example ``clean_readings.sql``); a file's first line
``-- uses: a, b`` lists the steps it builds on, in order, and they are
prepended as common table expressions.  Used by the tests to check the Spark
jobs row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries with a reference statement (the file of the same name).
ORACLE_QUERIES = [
    "ingest_air_readings", "daily_pollutant_means", "daily_aqi_class", "densify_daily",
    "interpolate_gaps", "class_distribution", "pm_guardrail", "attach_advisories",
     "ingest_param_payloads", "humidity_unit_check",
    "build_training_dataset", "calendar_features", "chronological_split", "regression_metrics",
    "class_accuracy", "conformal_widths", "sample_interval_summary", "apply_seasonal_bias",
    "restate_daily_means",
]


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def statement(name: str) -> str:
    """The full DuckDB statement of one query, with its shared steps as CTEs."""
    uses, body = _read(name)
    if not uses:
        return body
    ctes = []
    for step in uses:
        _, text = _read(step)
        ctes.append(f"{step} AS (\n{text}\n)")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    rest = "\n".join(lines).lstrip()
    if rest[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + rest[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + rest


def oracle_queries() -> dict[str, str]:
    return {name: statement(name) for name in ORACLE_QUERIES}
