"""Command line: run one job over a folder of input tables and write its result.

    python -m quantlake liquidity_flow --tables /data/market --out /data/out/flow

The job names are those of ``quantlake.plans``; ``--list`` prints them. The
result is written as Parquet (``--format`` also accepts csv and json).

Jobs that keep their own tables take their paths and settings by name, so that
each run continues where the last one ended:

    python -m quantlake run_auction_store --set payloads_path=/landed/today store=/data/auctions log=/data/log
    python -m quantlake run_continuous_futures --set contracts_path=c.csv prices_path=p.csv fmt=csv product=QBO n=2 out=/data/series
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import DataFrame

from quantlake.plans import auctions, futures, publication, streams, ticks
from quantlake.session import build_session
from quantlake.streaming import bars as streaming_bars
from quantlake.streaming.ingest import ingest_auctions as ingest_stream

MODULES = (ticks, futures, auctions, publication, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and params == ["spark", "folder"] and fn.__doc__
                    and returns in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def runs() -> dict:
    """Jobs that write tables of their own: ``run_*`` functions with paths and settings."""
    modules = (*MODULES, streaming_bars)
    found = {name: fn for m in modules for name, fn in inspect.getmembers(m, inspect.isfunction)
             if name.startswith("run_") and fn.__module__ == m.__name__}
    return found | {"run_auction_stream": ingest_stream}


def setting(text: str) -> tuple[str, object]:
    """``name=value``, the value read as a number, true, false or null where it is one."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quantlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--set", nargs="+", type=setting, default=[], metavar="NAME=VALUE",
                        help="paths and settings of a run_* job")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join([*sorted(available), *(f"{n}{inspect.signature(f)}" for n, f in sorted(runs().items()))]))
        return
    if args.job in runs():
        try:
            inspect.signature(runs()[args.job]).bind(None, **dict(args.set))
        except TypeError as err:
            parser.error(f"{args.job}: {err}")
        runs()[args.job](build_session(), **dict(args.set)).show(truncate=False)
        return
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = build_session()
    available[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
