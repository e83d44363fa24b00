"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse

from gaugeflow.llm import queries
from gaugeflow.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_quality,
        queries.documents_without_repeated_lines,
        queries.exact_duplicate_groups,
        queries.formatted_conversations,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.packed_documents,
        queries.page_texts,
        queries.sampled_segmentations,
        queries.token_counts,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser("gaugeflow.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    QUERIES[options.query](build_session(), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
