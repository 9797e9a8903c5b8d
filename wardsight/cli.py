"""Command-line interface. Each subcommand runs one job with the given input and output paths."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from wardsight.functions.draws import DEFAULT_SEED
from wardsight.operators.detection import DEFAULT_THRESHOLD
from wardsight.plans import admissions, phases, publishing, recovery
from wardsight.plans.detect import PhaseFailed, detect, log_counters
from wardsight.queries.catalog import (
    find_queries,
    find_streams,
    resume_stream,
    store_query,
)
from wardsight.session import get_session
from wardsight.sources.tables import MAX_FILES_PER_TRIGGER
from wardsight.sources.weights import read_weights

# CLI options, keyed by the job parameter they set.
_OPTIONS = {
    "seed": (
        ("-s", "--seed"),
        {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "seed of the draw (default %(default)s)",
        },
    ),
    "weights": (
        ("--weights",),
        {"help": "table of region, ord, population (default: the built-in regions)"},
    ),
    "multi_line": (
        ("--multi-line",),
        {"action": "store_true", "help": "allow line breaks inside quoted values"},
    ),
    "short_rows": (
        ("--short-rows",),
        {
            "choices": admissions.SHORT_ROW_MODES,
            "default": "fail",
            "help": "for rows that lack fields",
        },
    ),
    "with_population": (
        ("--population",),
        {"action": "store_true", "help": "append the population of each row's region"},
    ),
    "threshold": (
        ("--threshold",),
        {
            "type": float,
            "default": DEFAULT_THRESHOLD,
            "help": "least |z| to flag (%(default)s)",
        },
    ),
    "rejects_path": (
        ("--rejects",),
        {"help": "folder for bad lines (default: OUTPUT_rejected)"},
    ),
    "batch_files": (
        ("--batch-files",),
        {
            "type": int,
            "default": MAX_FILES_PER_TRIGGER,
            "help": "files per batch (default %(default)s)",
        },
    ),
    "resume": (
        ("--resume",),
        {
            "action": "store_true",
            "help": "skip phases whose output is complete and up to date",
        },
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardsight", description="Find unusual hospital bills."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable,
        paths: str,
        options: str = "",
        choices: Sequence[str] = (),
    ) -> None:
        """Register a job as a subcommand, given its path (optional if bracketed) and option names."""
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of %(choices)s"
            )
        for path in paths.split():
            subparser.add_argument(
                path.strip("[]"), nargs="?" if path.startswith("[") else None
            )
        for option in options.split():
            flags, kwargs = _OPTIONS[option]
            subparser.add_argument(*flags, dest=option, **kwargs)

    admission_options = "seed weights multi_line"
    phase_options = "rejects_path resume"
    enrich_options = f"{admission_options} short_rows with_population"
    add_command(
        "enrich", admissions.enrich_file, "input_path output_path", enrich_options
    )
    add_command(
        "baseline", phases.build_baseline, "input_path output_path", phase_options
    )
    add_command(
        "label",
        phases.label_lines,
        "input_path output_path baseline_path",
        f"threshold {phase_options}",
    )
    add_command("count", phases.count_labels, "input_path output_path", phase_options)
    add_command(
        "detect",
        detect,
        "training_path baseline_output scoring_path labels_output "
        "[counts_output] [supplied_baseline]",
        "threshold resume",
    )
    add_command(
        "admissions",
        admissions.detect_in_admissions,
        "input_path output_folder",
        f"threshold {admission_options}",
    )
    add_command(
        "recover",
        recovery.recover_lines,
        "input_path baseline_path output_path",
        "threshold",
    )
    add_command(
        "charts", publishing.publish_charts, "labels_path output_folder", "threshold"
    )
    add_command(
        "score", publishing.publish_labels, "billings_path output_path", "threshold"
    )
    add_command(
        "dashboard",
        publishing.publish_dashboard,
        "billings_path output_path",
        "threshold",
    )
    add_command(
        "query", store_query, "data_dir output_path", choices=sorted(find_queries())
    )
    add_command(
        "stream",
        resume_stream,
        "data_dir folder [output_path]",
        "batch_files",
        find_streams(),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 if the job failed and 2 for bad usage."""
    job_kwargs = vars(_build_parser().parse_args(argv))
    command = job_kwargs.pop("command")
    job = job_kwargs.pop("job")
    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("wardsight").setLevel(logging.INFO)
    spark = get_session()
    try:
        if job_kwargs.get("weights"):
            job_kwargs["weights"] = read_weights(spark, job_kwargs["weights"])
        result = job(spark, **job_kwargs)
    except (ValueError, OSError, PhaseFailed, PySparkException, Py4JJavaError) as error:
        print(f"wardsight {command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, phases.PhaseResult):
        log_counters(command, result.counters)
    return 0
