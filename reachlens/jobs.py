"""Job catalogue and command-line runner.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files reachlens.zip \\
        reachlens/jobs.py interest_entropy --data <input tables folder> --out <output path>

(or ``python -m reachlens.jobs ...`` with a local session) runs one job and
writes its result as Parquet, or prints it with ``--show``. ``--set name=value`` gives
the job's other parameters, such as ``--set cutoff=2018-06-30`` or ``--set "clusters=[0, 3]"``.
"""

from __future__ import annotations

import argparse
import ast
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachlens.plans import activity, audience, clustering, ingest, pages, prediction, text, topics

_MODULES = (audience, activity, text, prediction, clustering, topics, pages, ingest)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plans modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", None) == module.__name__
                and list(getattr(fn, "__code__", None).co_varnames[:2]) == ["spark", "data_dir"]
            ):
                jobs[name] = fn
    return jobs


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with the value read as a Python literal where it is one, else as text."""
    name, equals, value = text.partition("=")
    if not equals or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="reachlens.jobs", description="Run one reachlens job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; may be given several times")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"reachlens-{args.job}").getOrCreate()
    result = jobs[args.job](session, args.data, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
