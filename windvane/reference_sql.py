"""DuckDB SQL that states what some jobs return, used to test them.

Each statement is kept in a ``.sql`` file next to the code it describes and
runs over the landed tables registered as views under their own names.  The
validity rules live once, in ``operators/valid_observations.sql``, as common
table expressions (``distinct_responses``, ``labelled``, ``valid_obs`` and
``valid_obs_extra``) that every statement may use.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def sql_text(relative: str) -> str:
    return (_ROOT / relative).read_text()


def with_valid_observations(query: str) -> str:
    """Prefix a query with the validity CTEs; a query may start with its own WITH."""
    ctes = _strip_comments(sql_text("operators/valid_observations.sql")).strip()
    body = _strip_comments(query).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_query(relative: str, **params: str) -> str:
    """The statement in ``relative`` (under the package), with ``{name}`` placeholders filled."""
    text = sql_text(relative)
    if params:
        text = text.format(**params)
    return with_valid_observations(text)


def hourly_mart_sql(measure: str, prefix: str, day: str) -> str:
    """Reference mart of one measure for one day; ``day`` is SQL (a literal or expression)."""
    return reference_query("plans/hourly_mart.sql", measure=measure, prefix=prefix, day=day)


# The day before the latest run, the default day of the daily jobs.
DEFAULT_DAY_SQL = "(SELECT max(run_ts)::DATE - 1 FROM responses)"
