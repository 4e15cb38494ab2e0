"""Run one job over a tables folder and write its result.

    python -m marquee JOB TABLES_DIR [OUTPUT] [--format parquet] [--show N]
    spark-submit --py-files marquee.zip marquee/__main__.py JOB TABLES_DIR OUTPUT

JOB is the name of any job function in ``marquee.plans`` (for example ``movie_rating_report``
or ``answer_requests``). With OUTPUT the result is written there (the run fails if OUTPUT
exists); without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from marquee.session import configure

PLAN_MODULES = ("reports", "records", "models", "recommend", "streams", "pipeline")


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"marquee.plans.{module_name}")
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    builder = SparkSession.builder.appName(f"marquee-{args.job}").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    configure(spark)
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
