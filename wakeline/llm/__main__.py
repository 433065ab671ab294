"""Command-line entry point for the corpus queries: ``python -m wakeline.llm --help``."""

import sys

from wakeline.cli import main
from wakeline.llm import queries

COMMANDS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.texts_without_boilerplate,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.contaminated_documents,
    queries.personal_data,
    queries.archived_pages,
    queries.document_shards,
    queries.packed_pieces,
)

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
