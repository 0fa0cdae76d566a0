"""Run a corpus query from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.session import build_session

COMMANDS = (
    queries.license_notices,
    queries.unigram_token_counts,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.cross_entropy_scores,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.deduplicated_passages,
    queries.exact_neighbours,
    queries.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        description = inspect.getdoc(query)
        name = query.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        subparser.add_argument("--data-dir", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session("skyledger.llm"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
