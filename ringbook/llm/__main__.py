"""``python -m ringbook.llm``: run one corpus query on a folder of tables. Also the ``spark-submit`` entry point."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ringbook.errors import RingbookError
from ringbook.llm import queries
from ringbook.session import build_session

QUERIES = (
    queries.personal_data,
    queries.secrets,
    queries.languages,
    queries.text_duplicates,
    queries.vector_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.token_round_trip,
    queries.packed_sequences,
    queries.even_shards,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and write its result. Return exit code 0 on success, or 1 on a ``RingbookError``."""
    parser = argparse.ArgumentParser(
        "python -m ringbook.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.replace("%", "%%"),
            description=query.__doc__,
        )
        command.add_argument("--data", help="folder of input tables", required=True)
        command.add_argument(
            "--out", help="new folder for the result as Parquet", required=True
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)

    app_name = f"ringbook {args.query.__name__}"
    try:
        args.query(
            SparkSession.getActiveSession() or build_session(app_name), args.data
        ).write.parquet(args.out)
    except RingbookError as error:
        print(f"{app_name}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
