"""End-to-end jobs: each reads a data folder and returns a result DataFrame.

Every job function has the signature ``job(spark, data_dir) -> DataFrame``.
Where plain SQL can state a job's result, a DuckDB ``.sql`` file of the same
name sits in this folder; :func:`reference_sql` returns it with the shared
definitions of current and hourly bars prepended, for use as a test oracle.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))


def trade_chain(prefix: str, series: str) -> str:
    """Trade, equity, drawdown and metric views over the signal series view ``series``.

    The views are named ``{prefix}_trades``, ``{prefix}_values``, ``{prefix}_return_metrics``
    and so on, so one statement of the trading rules serves every signal source.
    """
    with open(os.path.join(_HERE, "trade_chain.sql")) as f:
        lines = [ln for ln in f.read().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().replace("{p}", prefix).replace("{series}", series)


def with_shared_views(body: str) -> str:
    """Prepend the shared bar, indicator and trade definitions to a query.

    The trade chain over the supplied signals is part of the shared views; a
    query may place another one with ``{trade_chain:PREFIX:SERIES}``.
    """
    with open(os.path.join(_HERE, "shared_views.sql")) as f:
        shared = f.read().strip().rstrip(";")
    shared = f"{shared},\n{trade_chain('supplied', 'supplied_series')}"
    body = body.strip().rstrip(";")
    for prefix, series in re.findall(r"\{trade_chain:(\w+):(\w+)\}", body):
        body = body.replace(f"{{trade_chain:{prefix}:{series}}}", trade_chain(prefix, series))
    return f"WITH RECURSIVE {shared}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name``, or None if there is none.

    The SQL reads the raw tables as views named after them.
    """
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return with_shared_views(f.read())


def reference_sql_names() -> list[str]:
    return sorted(
        f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f not in ("shared_views.sql", "trade_chain.sql")
    )
