"""Command-line entry point for the corpus jobs: `python -m trackmill.llm list`."""

from trackmill.cli import main
from trackmill.llm import jobs

JOBS = (
    jobs.benchmark_matches,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.packed_pieces,
    jobs.piece_encodings,
    jobs.pseudo_likelihood_scores,
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.shard_placements,
    jobs.token_stream_index,
    jobs.token_totals,
    jobs.whitened_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
