"""Run a corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from segmentry.llm import jobs
from segmentry.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.collapsed_documents,
        jobs.document_languages,
        jobs.document_licences,
        jobs.document_quality,
        jobs.document_runs,
        jobs.embedding_negatives,
        jobs.embedding_neighbours,
        jobs.exact_groups,
        jobs.quality_documents,
        jobs.quality_losses,
        jobs.shuffled_shards,
        jobs.simhash_groups,
        jobs.source_mix,
        jobs.stored_tokens,
        jobs.training_batches,
        jobs.url_model_accuracy,
        jobs.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and write its result to ``<output>/results/<job>``, which must not exist."""
    parser = argparse.ArgumentParser(prog="segmentry.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the source tables")
    parser.add_argument(
        "--output", required=True, help="folder for everything that is stored"
    )
    parser.add_argument(
        "--labels", help="Parquet table of url and blocked, for the URL jobs"
    )
    parser.add_argument(
        "--thresholds", help="JSON lines of thresholds, for the quality_ jobs"
    )
    args = parser.parse_args(argv)
    spark, job = build_session(), JOBS[args.job]
    job_kwargs = {"output_dir": args.output} if job is jobs.stored_tokens else {}
    job_kwargs |= {"labels": spark.read.parquet(args.labels)} if args.labels else {}
    job_kwargs |= (
        {"thresholds": spark.read.json(args.thresholds)} if args.thresholds else {}
    )
    result = job(spark, args.data, **job_kwargs)
    result.write.parquet(f"{args.output}/results/{args.job}")


if __name__ == "__main__":
    main()
