"""Command line of the Train, Serve and Evaluate programs, also for spark-submit."""

from __future__ import annotations

import argparse

from sentiflow import programs
from sentiflow.session import build_session


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="sentiflow", description=programs.__doc__)
    commands = top.add_subparsers(dest="command", required=True)
    train = commands.add_parser("train", help="fit and save the classifiers")
    train.add_argument("--corpus", required=True, help="CSV with a header: id, 0/1 label, text")
    train.add_argument("--models", required=True, help="folder for the saved models")
    serve = commands.add_parser("serve", help="score and count lines as they land")
    serve.add_argument("--lines", required=True, help="folder in which the lines land")
    serve.add_argument("--format", default="text", choices=["text", "parquet"])
    serve.add_argument("--models", required=True, help="folder of the saved models")
    serve.add_argument("--out", required=True, help="folder for logs, word counts and checkpoints")
    serve.add_argument("--every", help="time between batches, such as '10 seconds'; without it, stop at the last line")
    evaluate = commands.add_parser("evaluate", help="measure the logs against hand labels")
    evaluate.add_argument("--logs", required=True, help="folder holding <model>/output.csv")
    evaluate.add_argument("--labels", required=True, help="CSV without a header: 0/1 label, text")
    for command in (train, evaluate):
        command.add_argument("--multi-line", action="store_true", help="texts may hold line breaks")
        command.add_argument("--null-value", default="", help="how the CSV writes a missing value")
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"sentiflow {args.command}")
    if args.command == "train":
        programs.train(spark, args.corpus, args.models, args.multi_line, args.null_value).show()
    elif args.command == "evaluate":
        programs.evaluate(spark, args.logs, args.labels, args.multi_line, args.null_value).show()
    else:
        trigger = {"processingTime": args.every} if args.every else None
        for query in programs.serve(spark, args.lines, args.models, args.out, args.format, trigger):
            query.awaitTermination()


if __name__ == "__main__":
    main()
