"""Command-line entry point: ``python -m lapsewise.llm <job> <data> <output>``."""

import argparse
import sys
from collections.abc import Sequence

from lapsewise.errors import InputError
from lapsewise.llm import queries
from lapsewise.session import session_builder
from lapsewise.sources.parquet import write_table
from lapsewise.sources.scratch import scratch_scope

_JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.document_quality,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.personal_data,
        queries.packed_documents,
        queries.formatted_conversations,
        queries.nearest_embeddings,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a folder of tables, and write its result to ``<output>/<job>.parquet``."""
    parser = argparse.ArgumentParser(prog="lapsewise.llm", description=main.__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("data", help="folder of the corpus tables")
    parser.add_argument("output", help="folder to write to")
    args = parser.parse_args(argv)
    spark = session_builder(f"lapsewise {args.job}").getOrCreate()
    job = _JOBS[args.job]
    options = (
        {"archive_dir": f"{args.output}/archive"}
        if job is queries.archived_pages
        else {}
    )
    try:
        with scratch_scope(spark):
            write_table(job(spark, args.data, **options), args.output, args.job).show()
    except InputError as error:
        sys.exit(str(error))


if __name__ == "__main__":
    main()
