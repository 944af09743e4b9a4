"""Run one job and write its result as Parquet.

Usage (with ``spark-submit`` or plain ``python``)::

    python -m tidemark apply.apply_changes /data/tables /data/out/mirror
    python -m tidemark notify.stream_apply_notified_files /data/tables /data/out/mirror --work-dir /shared/jobs/products

The job is named as ``<module>.<function>`` of ``tidemark.plans``; it reads the
table directory, and its result is written to the output folder, which must not
exist yet. Session settings come from ``spark-submit`` / ``spark-defaults.conf``,
on top of :data:`tidemark.session.DEFAULT_CONF`.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tidemark.session import build_session


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name or not function_name:
        raise SystemExit(f"name the job as <module>.<function>, for example apply.apply_changes (got {job!r})")
    module = importlib.import_module(f"tidemark.plans.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or not callable(function):
        raise SystemExit(f"tidemark.plans.{module_name} has no job {function_name!r}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of tidemark.plans, such as apply.apply_changes")
    parser.add_argument("tables_dir", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--work-dir", help="folder for the job's own tables and checkpoints")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"tidemark {args.job}")
    kwargs = {}
    if args.work_dir and "work_dir" in inspect.signature(job).parameters:
        kwargs["work_dir"] = args.work_dir
    job(spark, args.tables_dir, **kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
