"""Run one corpus operator, with its standard settings, on a folder of tables and store its whole result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from zonesift.llm import queries
from zonesift.llm.recipe import END_ID, read_table
from zonesift.llm.token_shards import write_token_shards
from zonesift.llm.vocabulary import Vocabulary
from zonesift.session import build_session

COMMANDS = {
    "extract-text": queries.page_main_texts,
    "quality-rules": queries.quality_verdicts,
    "quality-scores": queries.quality_scores,
    "licenses": queries.license_findings,
    "near-duplicates": queries.near_duplicate_classes,
    "embedding-duplicates": queries.embedding_duplicates,
    "mix": queries.source_mix,
    "count-tokens": queries.token_counts,
    "round-trip": queries.token_round_trips,
    "shards": queries.document_shards,
    "token-digests": queries.stored_token_digests,
    "align-tokens": queries.token_alignment_scores,
    "source-divergence": queries.source_divergence,
}


def store_token_shards(spark: SparkSession, tables: str, output: str) -> None:
    """Encode all documents into searchable token shards."""
    write_token_shards(
        read_table(spark, tables, "documents"), Vocabulary.load(), output, END_ID
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Fails without overwriting if the output directory exists."""
    parser = ArgumentParser(prog="python -m zonesift.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in (COMMANDS | {"token-shards": store_token_shards}).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.command)
    if args.command in COMMANDS:
        COMMANDS[args.command](spark, args.tables).write.parquet(args.output)
    else:
        store_token_shards(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
