"""Run one report on the documents of a data folder and save it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from cotally.llm.queries import REPORTS
from cotally.session import get_submit_session
from cotally.sources.sinks import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="cotally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        description = inspect.getdoc(report)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=description
        )
        subparser.add_argument(
            "data_dir", help="a folder of input tables named NAME.parquet"
        )
        subparser.add_argument("result", help="the new folder for the report")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    publish_table(args.report(get_submit_session(), args.data_dir), args.result)


if __name__ == "__main__":
    main()
