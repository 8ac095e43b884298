"""Run one corpus operator on a data directory and write the result as Parquet."""

import argparse

from hopboard.llm import queries
from hopboard.session import build_session
from hopboard.sinks.folders import replace_output

JOBS = {
    job.__name__: job
    for job in (
        queries.page_main_texts,
        queries.url_verdicts,
        queries.document_languages,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.near_duplicate_classes,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.source_mix,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m hopboard.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args()
    with build_session(
        f"hopboard {args.job}", dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        replace_output(JOBS[args.job](spark, args.data), args.output)


if __name__ == "__main__":
    main()
