"""Command-line entry point for the corpus jobs: `python -m flowledger.llm --help`."""

import sys
from flowledger.llm import jobs

COMMANDS = {
    job.__name__: job
    for job in (
        jobs.archive_derivatives,
        jobs.page_main_texts,
        jobs.quality_grades,
        jobs.quality_rule_verdicts,
        jobs.toxicity_scores,
        jobs.file_licences,
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.bpe_round_trip,
        jobs.packed_pieces,
    )
}
