"""Run one corpus operator over a data folder: ``python -m sightlake.llm --help``."""

import argparse

from pyspark.sql import SparkSession

from sightlake.llm import queries

QUERIES = (
    queries.orc_token_shards,
    queries.license_families,
    queries.quality_scores,
    queries.secret_spans,
    queries.document_languages,
    queries.repeated_passages,
    queries.simhash_groups,
    queries.hamming_neighbors,
    queries.bpe_round_trip,
    queries.benchmark_contamination,
)


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser(
        "sightlake.llm", description="Training-data operators."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument("--save", required=True, help="the folder to write")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.builder.appName("sightlake").getOrCreate(), args.data
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()
