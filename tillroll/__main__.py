"""Run one job from the command line.

    python -m tillroll total_capture_report /data/receipts --shared /mnt/shared/tillroll
    python -m tillroll label_tokens /data/receipts --output /mnt/shared/tables/tokens

Without ``--output`` the result is shown; with it, the result is published as
a new version of that Parquet table. ``--shared`` names the folder for job
output and checkpoints when the cluster configures none.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import annotations, images, records, storage, streams, tagging, words

MODULES = (annotations, images, records, storage, streams, tagging, words)


def jobs() -> dict:
    """Jobs that need only a session and a data folder, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            needed = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            returns = inspect.signature(fn).return_annotation
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not needed and returns in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding receipt_images, ocr_records and labeled_words")
    parser.add_argument("--output", help="publish the result as a new version of this Parquet table")
    parser.add_argument("--shared", help="shared folder for job output when spark.checkpoint.dir is unset")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--ui", action="store_true", help="serve the Spark UI while the job runs (off by default)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tillroll.sources import versioned

    spark = (SparkSession.builder.appName(f"tillroll {args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    if args.shared and not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(args.shared)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        print(versioned.write_version(result, args.output))
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
