"""Run one ready-made job and store its result as Parquet.

Usage::

    spark-submit -m telemetry_spark.plans <job> <tables_folder> <output_folder>
    python -m telemetry_spark.plans <job> <tables_folder> <output_folder>

``tables_folder`` holds the tables as ``<name>.parquet``; the result is
written to ``output_folder`` (which must not exist yet).
"""

from __future__ import annotations

import sys

from telemetry_spark.plans import (
    catalog_jobs,
    estimate_jobs,
    hydrology_jobs,
    ingest_jobs,
    regime_jobs,
    registry_jobs,
    series_jobs,
    weather_jobs,
)
from telemetry_spark.session import build_session


def available_jobs() -> dict:
    """Job name to function, for every public job of the plan modules."""
    jobs = {}
    modules = (catalog_jobs, series_jobs, registry_jobs, weather_jobs, ingest_jobs, hydrology_jobs, estimate_jobs, regime_jobs)
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                takes_tables = code is not None and code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "base")
                if takes_tables and fn.__annotations__.get("return") == "DataFrame":
                    jobs[name] = fn
    return jobs


def main(argv: list[str]) -> int:
    jobs = available_jobs()
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__)
        print("jobs:", ", ".join(sorted(jobs)))
        return 2
    name, tables, output = argv
    spark = build_session(f"telemetry-{name}")
    jobs[name](spark, tables).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
