"""CLI for the corpus reports: ``python -m fleetgauge.llm JOB --data-dir FOLDER [options]``."""

from fleetgauge import cli
from fleetgauge.llm import queries

OPTION_HELP = {
    "ledger_dir": "folder of the ledger of scanned contents; without it, everything is scanned",
    "tokenizer_dir": "folder of the tokenizer's file; without it, the one that TOKENIZER_DIR names",
}

if __name__ == "__main__":
    purpose = "Filter, deduplicate, mix and pack a training corpus."
    cli.run(
        cli.build_job_parser(
            "fleetgauge.llm", purpose, cli.discover_jobs(queries), OPTION_HELP
        ).parse_args()
    )
