"""Run a job from the command line.

    python -m fieldtrail list
    python -m fieldtrail run JOB FOLDER [--show N] [--out PATH]
    python -m fieldtrail review FOLDER --project-id P [--viewer V] [--editor E] ... [--list forms]

``review`` runs the review query with the options of ``AuditQuery``; ``--list``
shows its total or one of its choice lists instead of the page, and ``--after``
takes the last row of the page before as JSON.

``FOLDER`` holds the input tables as ``<table>.parquet``. With ``--out`` the
result is written as Parquet under ``PATH``, which must not exist yet;
otherwise the first ``N`` rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import json
from dataclasses import fields

from fieldtrail.plans import jobs
from fieldtrail.plans.query import AuditQuery, audit_query
from fieldtrail.session import build_session
from fieldtrail.sources.tables import load_tables

OUTPUTS = ("page", "total", "editors", "forms", "groups", "events", "arms", "instances", "actions")


def job_names() -> list[str]:
    """Public job functions of ``fieldtrail.plans.jobs`` taking ``(spark, folder)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters) == ["spark", "folder"] and signature.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def add_query_options(parser: argparse.ArgumentParser) -> None:
    """One option for each field of ``AuditQuery`` but the clock."""
    for field in fields(AuditQuery):
        if field.name != "now":
            kind = json.loads if field.name == "after" else int if field.type.startswith("int") else str
            required = field.name == "project_id"
            parser.add_argument(f"--{field.name.replace('_', '-')}", type=kind, required=required, default=None if required else field.default)


def query_from(args: argparse.Namespace) -> AuditQuery:
    return AuditQuery(**{f.name: getattr(args, f.name) for f in fields(AuditQuery) if hasattr(args, f.name)})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldtrail", description="Audit-trail jobs on Spark")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    review = commands.add_parser("review", help="run the review query on your own values")
    review.add_argument("--list", choices=OUTPUTS, default="page")
    add_query_options(review)
    for command in (run, review):
        command.add_argument("folder")
        command.add_argument("--show", type=int, default=20)
        command.add_argument("--out")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "review":
        result = getattr(audit_query(load_tables(spark, args.folder), query_from(args), store_rows=False), args.list)
    else:
        result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
