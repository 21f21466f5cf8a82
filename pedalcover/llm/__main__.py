"""Run one corpus report on a data folder."""

from __future__ import annotations

import argparse
import inspect

from pedalcover.llm import queries
from pedalcover.session import build_session


def main() -> None:
    reports = {
        name: report
        for name, report in inspect.getmembers(queries, inspect.isfunction)
        if report.__module__ == queries.__name__
        and "data_dir" in inspect.signature(report).parameters
    }
    parser = argparse.ArgumentParser(
        prog="python -m pedalcover.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:28}{report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="REPORT", help="a name from the list below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of NAME.parquet input tables"
    )
    parser.add_argument(
        "--to",
        help="write the rows to this new Parquet folder instead of printing the first ones",
    )
    args = parser.parse_args()
    df = reports[args.report](build_session(), args.data)
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show(truncate=40)


if __name__ == "__main__":
    main()
