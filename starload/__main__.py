"""Loads the drops of a landing folder into a warehouse, for a scheduler to submit::

    spark-submit starload/__main__.py <folder that holds raw/sales> <warehouse>

Each run goes on from the mark until no further drop is complete. It fails if a drop is rejected.
"""

import argparse
import sys
from pathlib import Path


def main(arguments: list[str] | None = None) -> int:
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))  # when submitted as a file
    from starload.plans.loader import Loader
    from starload.session import build_session
    from starload.sources.feeds import landing_feeds
    from starload.sources.listing import DEFAULT_PREFIX, list_landing
    from starload.sources.warehouse import Warehouse

    parser = argparse.ArgumentParser(prog="starload", description="Load new drops into a star-schema warehouse.")
    parser.add_argument("landing", help=f"folder that holds {DEFAULT_PREFIX}/<label>/")
    parser.add_argument("warehouse")
    parser.add_argument("--retry-dropped", action="store_true", help="try unresolved order lines again with each drop")
    parser.add_argument("--multi-line", action="store_true", help="allow line breaks in quoted CSV fields")
    given = parser.parse_args(arguments)
    spark = build_session()
    feeds = landing_feeds(spark, f"{given.landing.rstrip('/')}/{DEFAULT_PREFIX}", multi_line=given.multi_line)
    loader = Loader(Warehouse(spark, given.warehouse), feeds, retry_dropped=given.retry_dropped)
    while result := loader.run_next(list_landing(spark, given.landing)):
        print(result.batch_id, "loaded" if result.loaded else f"rejected: {result.reason}")
        if not result.loaded:
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
