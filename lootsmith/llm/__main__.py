"""CLI for corpus jobs: ``python -m lootsmith.llm JOB SOURCE RESULT [options]``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from pathlib import Path

from lootsmith.errors import InvalidInput
from lootsmith.llm import queries
from lootsmith.session import build_session

_JOBS = (
    queries.page_articles,
    queries.quality_ledger,
    queries.documents_without_boilerplate,
    queries.pseudonymous_documents,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.source_mix,
    queries.token_digests,
    queries.benchmark_matches,
    queries.document_languages,
    queries.repaired_conversations,
)


def _read_secret(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as exc:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {exc.strerror}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lootsmith.llm", description="Preparing training data"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        summary = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(job.__name__, help=summary.replace("%", "%%"))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder of Parquet tables, or catalog:SCHEMA"
        )
        subparser.add_argument("result", help="new folder for the result")
        if "secret" in parameters:
            subparser.add_argument(
                "--secret-file",
                dest="secret",
                type=_read_secret,
                required=True,
                help="file with the secret that keys the surrogates",
            )
        if "tokenizers" in parameters:
            subparser.add_argument(
                "--tokenizers", help="vocabulary folder (default: $TOKENIZER_DIR)"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result as Parquet, and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("result")
    try:
        job(build_session(), **args).write.parquet(output_path)
    except InvalidInput as exc:
        print(f"lootsmith.llm: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
