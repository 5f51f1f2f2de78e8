"""Run one job from the command line.

    python -m aqweave <job> <input folder> [--out <folder>] [--master local[8]]
        [--run-folder <folder>]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``python -m aqweave --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from aqweave import runs
from aqweave.session import build_session
from aqweave.streaming import runs as stream_runs


def available_jobs() -> dict:
    jobs = {}
    for module in (runs, stream_runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aqweave", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--run-folder", help="folder of an earlier run to resume, for jobs that can")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in jobs or not args.input:
        parser.error(f"name a job (one of --list) and an input folder; got {args.job!r}")
    spark = build_session(f"aqweave-{args.job}", master=args.master)
    resumed = {"run_folder": args.run_folder} if args.run_folder else {}
    result = jobs[args.job](spark, args.input, **resumed)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
