"""Command line: ``python -m percurso JOB ROOT [--out FOLDER] [--master URL] [--show N]``.

Runs one job of :mod:`percurso.jobs` over the raw tables under ROOT and prints its first
rows (or writes nothing more than the job itself writes, with ``--show 0``).
"""

from __future__ import annotations

import argparse
import inspect

from percurso import jobs
from percurso.config import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
                  and inspect.signature(f).return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="percurso", description="Run a travel-expense job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="table-store folder for jobs that publish tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {"out": args.out} if "out" in inspect.signature(fn).parameters and args.out else {}
    df = fn(spark, args.root, **kwargs)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
