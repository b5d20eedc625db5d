"""Apply a corpus operator to a directory of corpus tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gustline.llm import queries
from gustline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, in the given session or in a new one, and write the full result as Parquet."""
    listing = "\n".join(
        f"  {name:26}{inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "gustline.llm", description=__doc__, epilog=f"queries:\n{listing}"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument("--corpus", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
