"""Run one query from the command line.

    python -m ludex plans.serving.popular_games /data/catalog --show 20
    python -m ludex plans.refresh.refresh_catalog /data/catalog --write /out/report
    python -m ludex plans.serving.popular_games /data/catalog --param search=quest --param page=2

The query is a function ``ludex.<module>.<name>(spark, folder, **params)``;
parameters are given as ``name=value`` (numbers are read as numbers).  The
result is shown, or written as Parquet to a new folder with ``--write``.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ludex", description=__doc__.split("\n")[0])
    parser.add_argument("query", help="module and function, e.g. plans.serving.popular_games")
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"ludex.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)

    from ludex.session import build_session
    spark = build_session(args.master, app_name=f"ludex {function_name}")
    result = query(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
