"""Command line: run one job over a folder of tables.

    python -m lanecast JOB FOLDER [--show N] [--output PATH] [--strict] [--model PATH] [--work PATH]

`--output` writes the result as Parquet; `--strict` makes the checking jobs
(input_guards, check_predictions, validate_submission) exit with an error
naming the first failed rule. `--model` prices with a model that train_final_model
saved, `--work` lets a stream go on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lanecast.plans import approximate, audit, csv_files, evaluation, exploration, market, modelling, preparation, streams, submission

MODULES = [audit, preparation, evaluation, exploration, market, modelling, submission, approximate, streams, csv_files]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder) and returns a table."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="lanecast", description="Run one lanecast job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding loads.parquet, open_loads.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--strict", action="store_true", help="fail on any rule violation (checking jobs)")
    parser.add_argument("--model", help="folder of a saved model (pricing jobs)")
    parser.add_argument("--work", help="folder of a stream's results and progress (streaming jobs)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lanecast-{args.job}").getOrCreate()
    fn = available[args.job]
    given = {"strict": args.strict, "bundle_path": args.model, "work": args.work}
    unknown = [name for name, value in given.items() if value and name not in inspect.signature(fn).parameters]
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    try:
        result = fn(spark, args.folder, **{name: value for name, value in given.items() if value})
    except ValueError as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
