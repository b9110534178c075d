"""Jobs: each takes ``(spark, data_dir, ...)``, reads the stored tables under
``data_dir`` and returns a DataFrame. Jobs that store results write them under
the session's shared folder (see :mod:`flowgap.session`)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Plain SQL stating what job ``name`` returns, over tables registered as views by name.

    It is written as direct joins and aggregates (including the quadratic
    theta joins the jobs avoid), so it serves as an independent check on
    small data.
    """
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
