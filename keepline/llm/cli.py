"""The command line of the corpus operators: ``python -m keepline.llm JOB --source-dir FOLDER [--result FOLDER]``."""

import argparse
from collections.abc import Sequence

from keepline.cli import OPTIONS, add_job_commands, run_command
from keepline.llm import queries
from keepline.llm.token_counts import count_document_tokens

JOBS = (
    queries.file_licences,
    queries.url_verdicts,
    queries.language_id,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.jaccard_join,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.bpe_round_trip,
    count_document_tokens,
)

CORPUS_OPTIONS = {
    **OPTIONS,
    "tokenizer_dir": {
        "help": f"local folder that holds {queries.RANK_FILE}; TOKENIZER_DIR by default"
    },
    "path": {"required": True, "help": "token file, or folder of them"},
    "separator": {
        "required": True,
        "type": int,
        "help": "token id that ends a document",
    },
    "token_type": {"help": "NumPy type of a token, such as '<u2' or '<u4'"},
    "name_pattern": {"help": "names of the files to read, such as '*.bin'"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    parser = argparse.ArgumentParser(
        "keepline.llm", description="Preparing a training corpus on Apache Spark."
    )
    add_job_commands(parser, {job.__name__: job for job in JOBS}, CORPUS_OPTIONS)
    return run_command(parser, argv)
