"""Run one job on a catalogue folder: `python -m ludica <job> <source_dir> [--show N] [--out PATH]`.

`--out` writes the result as Parquet to a new folder (an existing one is an error); otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ludica.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ludica", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ludica-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
