"""CLI entry point for the corpus jobs: ``python -m tillroll.llm``."""

from tillroll.cli import main
from tillroll.llm import jobs, table_jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.rate_toxicity,
        jobs.rate_quality,
        jobs.find_exact_duplicates,
        jobs.find_near_duplicates,
        jobs.find_similar_vectors,
        jobs.pseudonymise_documents,
        jobs.encode_and_decode,
        jobs.export_token_files,
        jobs.pack_documents,
        table_jobs.write_sequences,
        table_jobs.count_document_tokens,
        table_jobs.update_token_counts,
        table_jobs.index_documents,
        table_jobs.remove_seen_documents,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
