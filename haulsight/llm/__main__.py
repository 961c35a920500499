"""Run a corpus query over a data folder, and write its result as Parquet."""

import argparse
import json
from collections.abc import Sequence

from haulsight.llm import queries
from haulsight.session import get_session
from haulsight.sources.outputs import publish
from haulsight.sources.scratch import scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.minhash_duplicates,
        queries.embedding_duplicates,
        queries.repeated_strings,
        queries.repeated_chunks,
        queries.benchmark_leaks,
        queries.secret_findings,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and print its row count as a line of JSON."""
    parser = argparse.ArgumentParser(prog="haulsight.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", required=True, help="gets a subfolder named after the query"
    )
    args = parser.parse_args(argv)
    spark = get_session(f"haulsight {args.query}")
    with scratch_scope(spark):
        result = QUERIES[args.query](spark, args.data_dir)
        print(json.dumps(publish(spark, args.output, parquet={args.query: result})))


if __name__ == "__main__":
    main()
