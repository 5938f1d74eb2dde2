"""Word counts, corpus comparison and co-occurrence recommendations on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cotally.jobs import ratings, words
from cotally.queries.catalog import all_queries, find_query
from cotally.session import get_submit_session
from cotally.sources.sinks import publish_table


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    result: str | None = None,
    output: str | None = None,
    batch: str | None = None,
    every: str | None = None,
) -> None:
    """Run a built-in query on a data directory, and show the first rows or save the full result."""
    query = find_query(name)
    options = {"output": output, "batch": batch, "every": every}
    query_kwargs = {option: value for option, value in options.items() if value}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{name} takes no --{unsupported.pop()}")
    result_df = query(spark, data_dir, **query_kwargs)
    if result:
        publish_table(result_df, result)
    else:
        result_df.show()


def list_queries(name: str | None) -> None:
    """List the built-in queries, or print the full description of one."""
    if name:
        print(inspect.getdoc(find_query(name)))
    else:
        for query_name, query in all_queries().items():
            print(f"{query_name:28}{_get_docstring_summary(query)}")


# CLI arguments come from each function's signature: required ones are positional, the rest options.
COMMANDS: dict[str, Callable[..., None]] = {
    "word-count": words.count_words,
    "top-common-words": words.find_top_common_words,
    "recommend": ratings.recommend,
    "count-corpora": words.count_corpora,
    "join-counts": words.join_saved_counts,
    "rank-counts": words.rank_saved_counts,
    "ingest-ratings": ratings.ingest_ratings,
    "baskets": ratings.save_baskets,
    "dense-matrix": ratings.save_dense_matrix,
    "save-matrix": ratings.save_matrix,
    "recommend-from-matrix": ratings.recommend_from_matrix,
    "query": run_query,
}

ARGUMENT_HELP = {
    "text": "a UTF-8 text file, folder or glob",
    "text_a": "the first text: a file, folder or glob",
    "text_b": "the second text",
    "corpora": "a folder with a corpus=NAME subfolder of text files per corpus",
    "stop_list": "a file with one word to leave out per line",
    "counts": "word<TAB>count files",
    "counts_a": "the first folder of word<TAB>count files",
    "counts_b": "the second folder of word<TAB>count files",
    "ratings": "files of user,item,score records",
    "rating_table": "a Parquet table with user_id, item_id and score",
    "matrix": "the folder of the stored co-occurrence matrix",
    "output": "the folder for the files, tables or model that are written",
    "single_file": "write one file instead of many; for small results only",
    "strict": "fail on a malformed record instead of quarantining it",
    "related_only": "leave out items that co-occur with none of the user's",
    "in_blocks": "cut baskets into rows of at most 1,000 distinct entries",
    "k": "how many words to list (default: %(default)s)",
    "n": "how many items to list per user (default: %(default)s)",
    "name": "a query, as shown by list-queries",
    "data_dir": "a folder of input tables named NAME.parquet",
    "result": "save the returned rows in this new Parquet folder",
    "batch": "for an update: the name under which it is applied once",
    "every": "for a stream: keep running at this interval, such as '1 minute'",
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = ARGUMENT_HELP[parameter.name]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    else:
        arg_type = int if parameter.annotation is int else str
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cotally", description=__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web UI during the run"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        _session, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    list_parser = subparsers.add_parser(
        "list-queries", help=_get_docstring_summary(list_queries)
    )
    list_parser.add_argument("name", nargs="?", help="the query to describe")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    web_ui = options.pop("web_ui")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cotally").setLevel(logging.INFO)
    try:
        if command == "list-queries":
            list_queries(**options)
        else:
            COMMANDS[command](get_submit_session(web_ui), **options)
    except (OSError, ValueError, PySparkException) as error:
        print(f"cotally {command}: {error}", file=sys.stderr)
        return 1
    return 0
