"""Run a corpus job on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tabseries.llm.jobs import JOBS
from tabseries.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="tabseries.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--result", required=True, help="a new folder for the result")
    arguments = parser.parse_args(argv)
    jobs[arguments.job](build_session(), arguments.data).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
