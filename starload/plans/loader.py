"""The incremental loader: apply one drop to the star, then commit the mark.

Per batch, in order: user dimension, product dimension, facts, calendar, report,
and finally the mark. Every write goes to the batch's own folder and replaces it,
so a run that fails part-way leaves the mark where it was, readers (who take state
at the mark) see nothing of it, and the rerun simply overwrites its folders.

A batch whose user or product snapshot holds a NULL or repeated id is rejected
before anything is written. Each batch reads the previous batch's written state, so
the lineage of a long fold never grows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starload.operators.calendar import calendar_between, calendar_days
from starload.operators.conform import conform_orders, conform_products, conform_users
from starload.operators.facts import current_versions, fact_rows, key_map, looked_up_orders, made_keys
from starload.operators.scd import scd1_merge, scd2_merge
from starload.plans.batches import batch_plan, snapshot_checks
from starload.plans.landing import pick_next_batch
from starload.sources.feeds import Feeds
from starload.sources.warehouse import Warehouse

# Unresolved order lines kept beside the facts.
DROPPED_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("file_path", StringType()),
        StructField("reason", StringType()),
    ]
)

STEPS = ("users", "products", "facts", "calendar", "commit")


class StoppedRun(RuntimeError):
    """Raised when a run is told to stop after a step (recovery drills)."""


@dataclass
class BatchResult:
    batch_id: str
    loaded: bool
    reason: str | None = None
    report: dict = field(default_factory=dict)


class Loader:
    """Loads drops from ``feeds`` into ``warehouse``.

    With ``retry_dropped``, lines whose user or product is unknown wait in a queue stored with
    each batch. Every later batch tries them again and loads those that now resolve."""

    def __init__(self, warehouse: Warehouse, feeds: Feeds, retry_dropped: bool = False):
        self.warehouse = warehouse
        self.feeds = feeds
        self.retry_dropped = retry_dropped

    # ---- checks ------------------------------------------------------------

    def rejection(self, batch_id: str) -> str | None:
        """Why ``batch_id`` may not load, or None. Checks run before any write."""
        batch = self.feeds.for_batch(batch_id)
        checks = snapshot_checks(batch.users, "users").unionByName(snapshot_checks(batch.products, "products"))
        found = {r.feed: r for r in checks.collect()}
        for feed in ("users", "products"):
            if feed not in found:
                return f"no {feed} snapshot"
            if not found[feed].accepted:
                r = found[feed]
                return f"{feed} snapshot has {r.null_ids} NULL ids and {r.repeated_ids} repeated ids"
        if not batch.orders.limit(1).collect():
            return "no orders feed"
        return None

    # ---- one batch -----------------------------------------------------------

    def apply(
        self, batch_id: str, stop_after: str | None = None, with_facts: bool = True, validated: bool = False
    ) -> BatchResult:
        """Apply one drop on top of the state at the current mark.

        A drop is refused while an earlier one isn't loaded, as it would be passed over.
        ``stop_after`` names a step after which the run stops with :class:`StoppedRun`,
        leaving the mark unmoved (for recovery drills). With ``with_facts=False`` only
        the dimensions are loaded and committed; a streaming fact load owns the facts.
        ``validated`` skips the snapshot checks when the caller has just run them."""
        wh = self.warehouse
        mark = self.mark()
        if mark is not None and batch_id <= mark:
            return BatchResult(batch_id, False, f"at or below the mark {mark}")
        previous = self._previous_report(mark)
        state = previous.get("batch_id")
        reason = None if validated else self._passed_over(batch_id, state) or self.rejection(batch_id)
        if reason:
            return BatchResult(batch_id, False, reason)
        batch = self.feeds.for_batch(batch_id)

        users = scd1_merge(
            wh.users_at(state) if state else None, conform_users(batch.users, keep_batch=False), "user_id"
        )
        wh.write_users(users, batch_id, rows_hint=previous.get("user_rows"))
        self._maybe_stop("users", stop_after)

        products = scd2_merge(
            wh.products_at(state) if state else None,
            conform_products(batch.products, keep_batch=False, price_type=wh.price_type),
            "product_id",
            "product_sk",
        )
        wh.write_products(products, batch_id, rows_hint=previous.get("product_rows"))
        self._maybe_stop("products", stop_after)

        added = self._load_facts(batch_id, batch, state) if with_facts else {}
        self._maybe_stop("facts", stop_after)

        # The calendar spans every committed fact date plus this batch's dates.
        low = min((r["min_dt"] for r in (previous, added) if r.get("min_dt") is not None), default=None)
        high = max((r["max_dt"] for r in (previous, added) if r.get("max_dt") is not None), default=None)
        wh.write_calendar(calendar_between(wh.spark, low, high), batch_id)
        self._maybe_stop("calendar", stop_after)

        report = {
            "batch_id": batch_id,
            **added,
            **self._dimension_sizes(batch_id),
            "calendar_days": calendar_days(low, high),
            "min_dt": low,
            "max_dt": high,
        }
        wh.write_log(report, batch_id)
        wh.commit(batch_id)
        self._mark = batch_id
        self._last_report = report
        return BatchResult(batch_id, True, None, report)

    def _load_facts(self, batch_id: str, batch: Feeds, state: str | None) -> dict:
        """Write a drop's facts and unresolved lines; their numbers and date-key bounds.

        ``state`` is the batch whose retry queue is taken up."""
        wh = self.warehouse
        users_now, products_now = wh.users_at(batch_id), wh.products_at(batch_id)
        lines = conform_orders(batch.orders, keep_file=True)
        if self.retry_dropped:
            lines = lines.unionByName(wh.retry_queue_at(state))
        looked_up = looked_up_orders(
            lines,
            key_map(users_now, "user_sk", "user_id"),
            key_map(current_versions(products_now), "product_sk", "product_id"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        classified = made_keys(looked_up)
        try:
            resolved, own = F.col("reason").isNull(), F.col("batch_id") == F.lit(batch_id)
            stats = classified.agg(
                F.count(F.when(resolved & own, F.lit(1))).alias("fact_rows"),
                F.count(F.when(~resolved & own, F.lit(1))).alias("dropped_orders"),
                F.min(F.when(resolved, F.col("date_sk"))).alias("min_dt"),
                F.max(F.when(resolved, F.col("date_sk"))).alias("max_dt"),
            ).first()
            wh.write_facts(fact_rows(classified.where(resolved & own), keep=("user_id",)), batch_id)
            wh.write_dropped(
                classified.where(~resolved & own).select(*[f.name for f in DROPPED_SCHEMA.fields]), batch_id
            )
            if self.retry_dropped:
                recovered = fact_rows(classified.where(resolved & ~own), keep=("batch_id",))
                # Lines without a user or product id can never resolve.
                waiting = classified.where(~resolved & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
                wh.write_recovered(recovered.withColumnRenamed("batch_id", "order_batch"), waiting, batch_id)
        finally:
            looked_up.unpersist()
        return stats.asDict()

    def mark(self) -> str | None:
        """The loader's mark, read once and then tracked as batches commit."""
        if not hasattr(self, "_mark"):
            self._mark = self.warehouse.mark()
        return self._mark

    def _previous_report(self, mark: str | None) -> dict:
        """The load report of the last batch at or below the mark (empty when there is none)."""
        last = getattr(self, "_last_report", None)
        if last is not None and last.get("batch_id") == mark:
            return last
        return self.warehouse.last_report(mark)

    def _passed_over(self, batch_id: str, state: str | None) -> str | None:
        """Why ``batch_id`` isn't the drop that follows the stored state, or None."""
        feeds = self.feeds.above(state) if state is not None else self.feeds
        earlier = F.col("batch_id") < F.lit(batch_id)  # reaches the scans, which then skip the other drops' rows
        labels = [feed.where(earlier).select(F.min("batch_id").alias("first")) for feed in (feeds.users, feeds.products, feeds.orders)]
        first = labels[0].unionByName(labels[1]).unionByName(labels[2]).agg(F.min("first")).first()[0]
        return f"the earlier drop {first} isn't loaded" if first is not None else None

    def _maybe_stop(self, step: str, stop_after: str | None) -> None:
        if stop_after == step:
            raise StoppedRun(f"stopped after {step}")

    def _dimension_sizes(self, batch_id: str) -> dict:
        wh = self.warehouse
        users = wh.users_at(batch_id).select(F.lit("users").alias("t"), F.lit(0).alias("c"))
        products = wh.products_at(batch_id).select(F.lit("products").alias("t"), F.col("is_current").alias("c"))
        rows = {
            r.t: r
            for r in users.unionByName(products)
            .groupBy("t")
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("c") == 1, 1)).alias("current"))
            .collect()
        }
        return {
            "user_rows": rows["users"].n if "users" in rows else 0,
            "product_rows": rows["products"].n if "products" in rows else 0,
            "current_products": rows["products"].current if "products" in rows else 0,
        }

    # ---- scheduled runs ------------------------------------------------------

    def run_next(self, listing: DataFrame, stop_after: str | None = None) -> BatchResult | None:
        """One scheduled run on the stored state: load and commit the drop that the listing
        of the landing folder offers after the mark. None when it offers none."""
        offered = pick_next_batch(listing, self.warehouse.marks_log(), self.warehouse.etl_name).first()
        return self.apply(offered.batch_id, stop_after) if offered else None

    # ---- many batches --------------------------------------------------------

    def pending_labels(self) -> list[tuple[str, bool]]:
        """Labels above the stored state with whether each could load, in order.

        Only those drops are read: the filter on ``batch_id`` reaches the feed scans, so a
        long history is not re-validated on every run."""
        state = self._previous_report(self.mark()).get("batch_id")
        feeds = self.feeds.above(state) if state is not None else self.feeds
        rows = batch_plan(feeds).select("batch_id", "ready").collect()
        return sorted((r.batch_id, r.ready) for r in rows)

    def load_all(self, until: str | None = None) -> list[BatchResult]:
        """Apply every pending drop in label order, stopping at the first one that is
        incomplete or rejected (or above ``until``)."""
        results = []
        for label, ready in self.pending_labels():
            if until is not None and label > until:
                break
            if not ready:
                results.append(BatchResult(label, False, "incomplete or rejected"))
                break
            result = self.apply(label, validated=True)
            results.append(result)
            if not result.loaded:
                break
        return results
