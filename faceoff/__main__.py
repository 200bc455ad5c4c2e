"""Run one query over a folder of tables and store its result.

    python -m faceoff league.regular_season_standings /data/league /out/standings
    python -m faceoff reports /data/league /out/league
    python -m faceoff shot-reports /data/league /out/shots

The query is ``<module>.<function>`` of ``faceoff.jobs``; the result is written
to the output path, which must not exist yet.  ``reports`` builds the games
table once and writes every league report below the output path;
``shot-reports`` does the same with the deduplicated feed and the shot reports.
"""

from __future__ import annotations

import argparse
import importlib

from faceoff.jobs.reports import build_league_reports, build_shot_reports
from faceoff.session import build_session


def resolve(query: str):
    module, _, name = query.rpartition(".")
    if not module or name.startswith("_"):
        raise SystemExit(f"expected <module>.<function> of faceoff.jobs, got {query!r}")
    job = getattr(importlib.import_module(f"faceoff.jobs.{module}"), name, None)
    if not callable(job):
        raise SystemExit(f"no query {query!r} in faceoff.jobs")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m faceoff", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function> of faceoff.jobs, e.g. league.regular_season_standings")
    parser.add_argument("data_dir", help="folder holding shot_events.parquet, game_sales.parquet, teams.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--input-bytes", type=int, default=None, help="input size, to size shuffle partitions")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, input_bytes=args.input_bytes)
    if args.query == "reports":
        build_league_reports(spark, args.data_dir, args.output)
        return
    if args.query == "shot-reports":
        build_shot_reports(spark, args.data_dir, args.output)
        return
    job = resolve(args.query)
    result = job(spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
