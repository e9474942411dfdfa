"""Command line: run one named query over a folder of landed tables.

    python -m wattline list
    python -m wattline spot_daily_stats /data/market --show 20
    python -m wattline build_offers /data/market --out /data/clean/offers
"""

from __future__ import annotations

import argparse
import sys

from wattline.catalog import QUERIES
from wattline.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattline", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    args = parser.parse_args(argv)
    if args.query == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error("give a known query name and a data folder (see 'list')")
    spark = local_session()
    df = QUERIES[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
