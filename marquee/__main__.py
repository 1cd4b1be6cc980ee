"""Run one job from the command line.

    python -m marquee JOB DATA [name=value ...] [--files] [--output PATH] [--show N]

JOB is a function of ``marquee.jobs`` and DATA the folder holding the input
tables. With ``--files``, JOB is a function of ``marquee.file_reports`` and DATA
the CSV or text file that it reads. ``name=value`` pairs become keyword parameters (whole numbers
and decimals are converted). With ``--output`` the whole result is written as
Parquet to a new folder; otherwise the first N rows (20) print as JSON lines.
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys
from types import ModuleType

from pyspark.sql import SparkSession

from marquee import file_reports, jobs
from marquee.operators.relational import check_n


def _value(text: str) -> object:
    if re.fullmatch(r"-?[0-9]+", text):
        return int(text)
    if re.fullmatch(r"-?[0-9]+\.[0-9]+", text):
        return float(text)
    return text


def job_names(module: ModuleType = jobs) -> list[str]:
    """Jobs runnable from the command line: functions taking a session and the
    place of their input."""
    names = []
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == module.__name__ and params[:1] == ["spark"] and params[1:2] in (["data_dir"], ["csv_path"], ["text_path"]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help=f"one of {', '.join(job_names())}")
    parser.add_argument("data", help="folder of the input tables, or the input file with --files")
    parser.add_argument("params", nargs="*", help="name=value keyword parameters")
    parser.add_argument("--files", action="store_true", help="read a CSV or text file instead of tables")
    parser.add_argument("--output", help="write the whole result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    module = file_reports if args.files else jobs
    if args.job not in job_names(module):
        parser.error(f"no job {args.job!r}; there are {', '.join(job_names(module))}")
    params = {}
    for pair in args.params:
        name, sep, value = pair.partition("=")
        if not sep:
            parser.error(f"parameters are name=value, got {pair!r}")
        params[name] = _value(value)
    run = getattr(module, args.job)
    try:
        # Wrong parameters end the call before Spark starts or a file is read.
        inspect.signature(run).bind(None, args.data, **params)
        if args.job == "movie_file_report":
            file_reports.movie_report(**{"report": "top_actors"} | params)
        elif "n" in params:
            check_n(params["n"])
    except (TypeError, ValueError) as wrong:
        parser.error(str(wrong))
    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    result = run(spark, args.data, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        for line in result.toJSON().take(args.show):
            print(line)
    return 0


if __name__ == "__main__":
    sys.exit(main())
