"""All reference SQL queries of the jobs, by job name (DuckDB dialect, with
each table registered as a view under its own name)."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from txrisk.plans import (message_jobs, model_jobs, monitoring_jobs,
                              transaction_jobs, trend_jobs)

    out: dict[str, str] = {}
    for module in (monitoring_jobs, transaction_jobs, message_jobs, model_jobs, trend_jobs):
        out.update(getattr(module, "ORACLES", {}))
    return out
