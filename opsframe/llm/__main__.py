"""CLI entry point for the corpus jobs: `python -m opsframe.llm`."""

from opsframe.cli import main
from opsframe.llm import jobs

JOBS = (
    jobs.balanced_shards,
    jobs.bpe_round_trip,
    jobs.embedding_neighbours,
    jobs.language_model_scores,
    jobs.periodic_runs,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.sequence_packing,
    jobs.simhash_components,
    jobs.spelling_variants,
    jobs.token_file_export,
    jobs.toxicity_scores,
    jobs.url_verdicts,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
