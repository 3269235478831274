"""Command-line entry point: `python -m tallyflow.llm --help`."""

from tallyflow.llm import queries
from tallyflow.llm.command import run_job

REPORTS = (
    queries.html_extraction,
    queries.language_id,
    queries.quality_rules,
    queries.toxicity,
    queries.license_scan,
    queries.minhash_near_dedup,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.decontamination,
    queries.best_fit_packing,
)

if __name__ == "__main__":
    run_job({report.__name__: report for report in REPORTS})
