"""Run a corpus plan over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillbook.llm import plans
from tillbook.session import get_or_create_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.quality_verdicts,
        plans.near_duplicate_groups,
        plans.repeated_passages,
        plans.benchmark_contamination,
        plans.packed_batches,
        plans.predicted_languages,
        plans.language_model_scores,
        plans.token_file_contents,
        plans.archived_pages,
    )
}


def build_parser(description: str) -> argparse.ArgumentParser:
    """Build an argument parser for the input and output paths of a corpus job."""
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument(
        "--data", required=True, help="the folder that has documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    parser = build_parser(__doc__)
    parser.add_argument("plan", choices=PLANS)
    args = parser.parse_args(argv)
    PLANS[args.plan](get_or_create_session(), args.data).write.parquet(args.output)
