"""CLI entry point. Run ``python -m shoptrail`` or pass this file to spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence

from shoptrail.catalog import get_all_queries
from shoptrail.plans import run, run_record
from shoptrail.reports.runs import save_comparison
from shoptrail.rules import Rules
from shoptrail.runtime import build_session
from shoptrail.sources.scratch import new_scratch_path

_NUMERIC_RULES = ("ts_min", "ts_max", "gap", "max_duration", "min_events")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Process a shop's behavior log."
    )
    commands = parser.add_subparsers(required=True)

    run_parser = commands.add_parser("run", help="turn a CSV log into the final table")
    run_parser.add_argument("csv", help="a headerless CSV file, or a folder of them")
    run_parser.add_argument("--output", required=True, help="folder for the results")
    run_parser.add_argument(
        "--temp", help="folder to keep the stages in, so that the run can resume"
    )
    for name in _NUMERIC_RULES:
        flag = "--" + name.replace("_", "-")
        default = getattr(Rules, name)
        run_parser.add_argument(
            flag, type=int, default=default, help=f"default: {default}"
        )
    run_parser.add_argument(
        "--all-behaviors",
        action="store_true",
        help="detect bots over all behaviors together",
    )
    run_parser.set_defaults(action=_run)

    resume_parser = commands.add_parser("resume", help="finish a stopped run")
    resume_parser.add_argument(
        "--output", required=True, help="the stopped run's folder for results"
    )
    resume_parser.add_argument(
        "--temp", required=True, help="the stopped run's folder for stages"
    )
    resume_parser.set_defaults(action=_resume)

    compare_parser = commands.add_parser(
        "compare", help="compare the timings and output of two runs"
    )
    compare_parser.add_argument(
        "baseline", help="a run record, or a folder whose latest is taken"
    )
    compare_parser.add_argument("candidate", help="likewise")
    compare_parser.add_argument(
        "--output", required=True, help="folder for the comparison, as JSON"
    )
    compare_parser.set_defaults(action=_compare)

    query_parser = commands.add_parser(
        "query", help="run a named query on a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with behavior_log.parquet and so on"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query_parser.add_argument(
        "--model", help="for bot_classifier: a folder in which to keep the model"
    )
    query_parser.set_defaults(action=_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        action=_list_queries
    )
    return parser


def _run(args: argparse.Namespace) -> None:
    thresholds = {name: getattr(args, name) for name in _NUMERIC_RULES}
    rules = Rules(per_behavior=not args.all_behaviors, **thresholds)
    spark = build_session()
    temp_dir = args.temp or new_scratch_path(spark, "stages")
    print(json.dumps(run.run(spark, args.csv, args.output, temp_dir, rules), indent=2))


def _resume(args: argparse.Namespace) -> None:
    print(json.dumps(run.resume(build_session(), args.output, args.temp), indent=2))


def _compare(args: argparse.Namespace) -> None:
    spark = build_session()
    baseline = run_record.read_as_history(
        spark, args.baseline, log_id=0, code_version="v1"
    )
    candidate = run_record.read_as_history(
        spark, args.candidate, log_id=0, code_version="v2"
    )
    save_comparison(baseline.union(candidate), args.output).drop("log_id").show()


def _query(args: argparse.Namespace) -> None:
    options = {"model_dir": args.model} if args.model else {}
    result = get_all_queries()[args.name](build_session(), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:28}{query.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)


if __name__ == "__main__":
    main()
