"""Run a corpus query from the command line: ``python -m tabloom.llm <query> --data-dir <folder>``."""

from tabloom.__main__ import main
from tabloom.llm import queries

JOBS = (
    queries.quality_scores,
    queries.inner_product_neighbours,
    queries.document_languages,
    queries.document_shards,
    queries.token_round_trip,
    queries.near_duplicate_documents,
    queries.source_mix,
    queries.near_duplicate_embeddings,
    queries.leaked_secrets,
    queries.shared_line_removal,
    queries.tokenizer_alignment,
    queries.spelling_variants,
    queries.license_mentions,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
