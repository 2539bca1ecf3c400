"""Command line: run one job over a data folder and save its result.

    python -m vireo.cli JOB DATA_DIR OUT_DIR [--master local[*]] [--format parquet]
    spark-submit --py-files vireo.zip vireo/cli.py JOB DATA_DIR OUT_DIR

The session's ``spark.checkpoint.dir`` (set it with ``--conf`` through
spark-submit on a cluster) holds intermediate tables and stream state.
"""

from __future__ import annotations

import argparse

from vireo.plans import JOBS
from vireo.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vireo")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="default: the launcher's master")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="default: the launcher's number")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    df = JOBS[args.job](spark, args.data_dir)
    df.write.mode("overwrite").format(args.format).save(args.out_dir)


if __name__ == "__main__":
    main()
