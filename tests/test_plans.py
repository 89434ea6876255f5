"""Physical plans: no Python in the per-row path, no cartesian products, and the
batch filter and column pruning reach the scans."""

import pytest

from starload.jobs import feed_quality, history, star_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [star_reports.daily_revenue, star_reports.top_buyers_per_state, star_reports.product_rank_by_quarter,
     history.product_change_log, history.retained_users, feed_quality.dropped_orders],
)
def test_plans_stay_in_the_jvm(spark, test_data_dir, job):
    text = plan_text(job(spark, f"{test_data_dir}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_batch_filter_and_pruning_reach_the_order_scan(spark, test_data_dir):
    text = plan_text(star_reports.daily_revenue(spark, f"{test_data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if "order_feed.parquet" in line]
    assert scans
    assert any("PushedFilters: [IsNotNull(batch_id), GreaterThanOrEqual(batch_id" in s for s in scans)
    # Only the columns the report needs are read.
    assert all("discount" not in s.split("ReadSchema:")[-1] and "file_path" not in s.split("ReadSchema:")[-1]
               for s in scans)


def test_loader_reads_one_batch_of_orders(spark, test_data_dir):
    from starload.operators.conform import conform_orders
    from starload.sources.feeds import feed_tables

    feeds = feed_tables(spark, f"{test_data_dir}/sf0.001").for_batch("2024-04-01")
    text = plan_text(conform_orders(feeds.orders))
    scan = [line for line in text.splitlines() if "order_feed.parquet" in line][0]
    assert "EqualTo(batch_id,2024-04-01)" in scan


def test_history_windows_share_one_shuffle(spark, test_data_dir):
    from starload.plans.batches import loadable_batches
    from starload.plans.history import build_history
    from starload.sources.feeds import feed_tables

    feeds = feed_tables(spark, f"{test_data_dir}/sf0.001")
    history = build_history(feeds, loadable_batches(feeds))
    for df in (history.product_appearances(), history.user_appearances()):
        text = plan_text(df)
        windows = text.count("Window [")
        assert windows >= 2 and text.count("Exchange hashpartitioning(product_id") + text.count(
            "Exchange hashpartitioning(user_id"
        ) == 1
