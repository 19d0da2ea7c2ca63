"""Run one named job from the command line.

    python -m feedlens <job> <data_dir> [--out PATH] [--master local[*]] [--rows N]
    python -m feedlens --list

Without ``--out`` the first rows are printed; with it the whole result is written as
Parquet.  On a cluster, submit a small driver script that calls the same functions, or
run this module with ``spark-submit`` through a wrapper that imports it.
"""

from __future__ import annotations

import argparse
import sys

from feedlens.plans import dashboard, event_log, feed, models, streams
from feedlens.session import build_session

MODULES = (feed, event_log, models, dashboard, streams)


def jobs() -> dict:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if not (callable(value) and not name.startswith("_")
                    and getattr(value, "__module__", None) == module.__name__):
                continue
            code = value.__code__
            required = code.co_argcount - len(value.__defaults__ or ())
            if (code.co_varnames[:2] == ("spark", "data_dir") and required == 2
                    and value.__annotations__.get("return") == "DataFrame"):
                found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(available))}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
