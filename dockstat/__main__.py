"""Run one job from the command line.

    python -m dockstat slot_kpis /data/inbound --show 20
    python -m dockstat refresh_inbound_marts /data/inbound
    python -m dockstat daily_site_kpis /data/inbound --out /data/reports/daily_site_kpis

``--out`` writes the result as Parquet to a new folder (an existing folder is
an error); otherwise the first ``--show`` rows are printed. ``--master`` picks
the Spark master when not launched through spark-submit.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from dockstat import jobs


def available_jobs() -> dict:
    tree = ast.parse(inspect.getsource(jobs))
    names = [n.name for n in tree.body if isinstance(n, ast.FunctionDef)
             and not n.name.startswith("_") and n.name != "staged_from"]
    return {n: getattr(jobs, n) for n in names}


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    p = argparse.ArgumentParser(prog="python -m dockstat", description="Run one dockstat job.")
    p.add_argument("job", choices=sorted(table), metavar="job", help="job name, e.g. slot_kpis")
    p.add_argument("input_dir", help="folder with one Parquet dataset per input table")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--master", help="Spark master, e.g. local[8]")
    args = p.parse_args(argv)

    from dockstat.session import build_session

    spark = build_session(args.master, app_name=f"dockstat-{args.job}")
    df = table[args.job](spark, args.input_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
