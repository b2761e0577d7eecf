"""Reference SQL (DuckDB dialect) stating the results of several jobs independently.

Each `sql/<job>.sql` file computes what the job of that name returns, over views named
after the tables (ga_events, channel_map, ...). Files that share the flattened period
rows, sessions and funnel include them with the `{period_events}` marker, which is
replaced by the common prefix in `sql/_period_events.sql`.
"""

from __future__ import annotations

from importlib import resources

_MARKER = "{period_events}"


def _read(name: str) -> str:
    return resources.files("clickpath.plans").joinpath("sql", name).read_text()


def reference_sql(job: str) -> str:
    """The reference statement of `job`, with the shared prefix expanded."""
    text = _read(f"{job}.sql")
    if _MARKER in text:
        text = text.replace(_MARKER, _read("_period_events.sql"))
    return text


def reference_sql_names() -> list:
    folder = resources.files("clickpath.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def all_reference_sql() -> dict:
    return {name: reference_sql(name) for name in reference_sql_names()}
