"""Run one lake job from the command line.

    python -m lakeworks JOB TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m lakeworks --list

Jobs are the public functions of ``lakeworks.plans`` and ``lakeworks.streaming``
whose first two parameters are ``spark`` and ``tables_dir`` and whose other
parameters have defaults. With ``--out`` the
result is written as Parquet (overwriting PATH); otherwise its first rows are
shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from lakeworks.session import build_session


def discover_jobs() -> dict[str, Callable]:
    jobs: dict[str, Callable] = {}
    for package in ("lakeworks.plans", "lakeworks.streaming"):
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{package}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters.values())
                names = [p.name for p in params[:2]]
                rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if names == ["spark", "tables_dir"] and rest_default:
                    jobs.setdefault(name, fn)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
