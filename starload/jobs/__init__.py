"""Ready-made jobs over a folder of feed tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
``order_feed``, ``user_snapshots``, ``product_snapshots``, ``feed_files``,
``load_marks`` and ``late_order_feed``, and returns a DataFrame. Jobs that load a warehouse write it to a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from pathlib import Path

_HERE = Path(__file__).parent
_USES = "-- uses: "
_SHARED = ("star", "late_lines")  # definitions that other files continue


def _sql(name: str) -> str:
    first, _, rest = (_HERE / f"{name}.sql").read_text().partition("\n")
    return _sql(first.removeprefix(_USES)) + rest if first.startswith(_USES) else f"{first}\n{rest}"


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, over views named after the feed
    tables, or None when the job has none (approximate results, streams).

    A file that starts with ``-- uses: <name>`` continues the shared definitions there."""
    return _sql(name) if name in reference_sql_names() else None


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)
