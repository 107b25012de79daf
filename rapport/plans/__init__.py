"""The named analyses, as pure functions from DataFrames to a DataFrame.

Plans take no paths and trigger no actions; :mod:`rapport.jobs` binds them to
stored tables and writes their results.  Where a plan's result can be stated
in plain SQL, a ``.sql`` file of the same name in ``rapport/plans/sql`` states
it over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, **params: object) -> str:
    """The SQL statement of an analysis, with ``{param}`` placeholders filled in."""
    text = resources.files("rapport.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return text.format(**params) if params else text


def sql_names() -> list[str]:
    folder = resources.files("rapport.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
