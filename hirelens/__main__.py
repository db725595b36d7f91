"""Run one job from the command line and write its result.

    python -m hirelens JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N] [--warehouse DIR]

JOB is a job name (``python -m hirelens --list`` prints them), ROOT the folder
holding the input tables. With ``--out`` the result is written there (the
write fails if the path exists; for CSV, array and struct columns are written
as JSON text); otherwise the first ``--show`` rows are printed. Load and
transform jobs continue the warehouse in ``--warehouse``; without it each run
starts from ROOT in a fresh folder. The Spark session comes from the
environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
import sys

from hirelens.plans import archive, boards, crawl, facts, history, models, replay, transform


HELPERS = {"rules", "staged"}


def jobs() -> dict:
    found = {}
    for module in (models, archive, replay, crawl, boards, facts, history, transform):
        for name in dir(module):
            fn = getattr(module, name)
            if name in HELPERS or name.startswith("_"):
                continue
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                args = getattr(fn, "__code__", None)
                if args is not None and args.co_varnames[: args.co_argcount] in (("spark", "root"), ("spark", "root", "warehouse")):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="hirelens", description="Run a hirelens job.")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--warehouse")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    table = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(table)))
        return 0
    if a.job not in table or not a.root:
        p.error(f"unknown job {a.job!r} or missing ROOT; use --list")
    keeps = "warehouse" in table[a.job].__code__.co_varnames[: table[a.job].__code__.co_argcount]
    if a.warehouse and not keeps:
        p.error(f"{a.job} keeps no warehouse")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hirelens-{a.job}").getOrCreate()
    df = table[a.job](spark, a.root, a.warehouse) if keeps else table[a.job](spark, a.root)
    if a.format == "csv":
        from pyspark.sql import functions as F
        from pyspark.sql import types as T

        nested = (T.ArrayType, T.MapType, T.StructType)
        df = df.select(
            *[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields]
        )
    if a.out:
        df.write.mode("errorifexists").format(a.format).option("header", "true").save(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
