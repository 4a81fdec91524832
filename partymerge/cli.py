"""Run a consolidation job on a folder of Parquet tables from the command line.

    python -m partymerge party_latest /data/consolidation --output /data/out/party_latest
    python -m partymerge linked_customers /data/consolidation --table out.linked_customers
    python -m partymerge --catalog tables.json
    python -m partymerge --list

``--catalog`` runs the consolidation from catalog tables to catalog tables.
Its JSON file has the keys ``party_tables``, ``link_tables`` (a list of names,
or lists by database), ``audit_table`` and ``site_table``, and optionally
``targets`` with ``party_table``, ``link_table``, ``lookup_view``,
``sites_view`` and ``location``.
``--output`` writes a new Parquet folder (``party_quarantine``: the usable and
the quarantined rows, ``party_latest_ordered``: files in report order) and
``--table`` replaces a catalog table.  Without them the first rows are printed.  The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from partymerge.plans import graph, links, matching, party, periods, quality, ratings, run, sites, snapshots, upserts
from partymerge.sources.sinks import publish_table
from partymerge.streaming import link_stream, party_stream, snapshot_stream

_MODULES = (party, links, matching, snapshots, sites, ratings, periods, quality, graph, run, upserts,
            party_stream, link_stream, snapshot_stream)


#: Jobs whose output is more than their result's rows.
EXPORTS = {"party_quarantine": quality.export_party_quarantine,
           "party_latest_ordered": party.export_party_latest_ordered}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``*_job(spark, folder)`` function of the job modules, by job name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def describe(fn: Callable) -> str:
    """First docstring line of a job, or of the function it wraps."""
    module = sys.modules[fn.__module__]
    inner = getattr(module, fn.__name__.removesuffix("_job"), None)
    own = inspect.getdoc(fn) or ""
    wrapped = (inspect.getdoc(inner) if inner is not None else None) or ""
    doc = wrapped if (not own or own.startswith("Read the tables from")) and wrapped else own
    return doc.splitlines()[0] if doc else ""


def deliver(result: DataFrame, output: str | None) -> int:
    """Write the result to ``output``, or print its first rows."""
    if output:
        result.write.mode("errorifexists").parquet(output)
    else:
        result.show(20, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m partymerge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--table", metavar="NAME", help="replace this catalog table with the result")
    parser.add_argument("--catalog", metavar="FILE", help="consolidate the catalog tables that this JSON file names")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.catalog:
        with open(args.catalog, encoding="utf-8") as f:
            names = json.load(f)
        targets = run.Targets(**names.pop("targets", {}))
        spark = SparkSession.builder.appName("partymerge-catalog").getOrCreate()
        return deliver(run.catalog_consolidation_run(spark, run.CatalogSources(**names), targets), args.output)
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:40s} {describe(fn)}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"partymerge-{args.job}").getOrCreate()
    if args.output and args.job in EXPORTS:
        EXPORTS[args.job](spark, args.folder, args.output)
        return 0
    result = available[args.job](spark, args.folder)
    if args.table:
        publish_table(result, args.table)
        return 0
    return deliver(result, args.output)


if __name__ == "__main__":
    sys.exit(main())
