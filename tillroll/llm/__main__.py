"""Command-line interface for the corpus queries: ``python -m tillroll.llm QUERY --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.registry import get_package_queries
from tillroll.session import build_session
from tillroll.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, then print its first rows or save the full result."""
    args = _build_parser().parse_args(argv)
    result_df = args.query(build_session(f"tillroll {args.name}"), args.data)
    if args.save:
        write_table(result_df, args.save)
    else:
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m tillroll.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="QUERY", required=True)
    for name, query in get_package_queries("llm").items():
        description = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write all rows to a folder as Parquet instead",
        )
    return parser


if __name__ == "__main__":
    main()
