"""Run one corpus operator with production settings, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedyard.llm import queries
from feedyard.session import build_session

QUERIES = (
    queries.line_block_main_text,
    queries.neighbour_quality_scores,
    queries.adaptive_quality_rules,
    queries.fuzzy_line_dedup,
    queries.bit_minhash_dedup,
    queries.quantised_embedding_dedup,
    queries.streaming_sentence_pieces,
    queries.flat_token_files,
    queries.cutting_stock_packing,
    queries.kd_tree_shards,
    queries.suffix_tree_collocations,
    queries.formatted_chats,
    queries.training_triples,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m feedyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds one <table>.parquet for each corpus table",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        SparkSession.getActiveSession() or build_session(), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
