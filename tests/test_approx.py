"""The approximate reports against brute force on the same star."""

import pytest
from pyspark.sql import functions as F

from starload.jobs.common import star
from starload.plans import reports


@pytest.fixture(scope="module")
def small_star(spark, test_data_dir):
    return star(spark, f"{test_data_dir}/sf0.01", materialize=True)


def test_distinct_buyers_estimate_is_within_five_percent(small_star):
    approx = {(r.year, r.month): r.buyers_estimate for r in reports.approx_distinct_buyers_by_month(small_star).collect()}
    facts = small_star.facts.where(F.col("date_sk").isNotNull())
    exact = {
        (r.y, r.m): r.n
        for r in facts.groupBy((F.col("date_sk") / 10000).cast("int").alias("y"),
                               ((F.col("date_sk") / 100).cast("int") % 100).alias("m"))
        .agg(F.countDistinct("user_sk").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantity_percentiles_have_the_right_rank(small_star):
    got = {r.category: r for r in reports.approx_quantity_percentiles(small_star).collect()}
    priced = reports.priced_facts(small_star, ("category",)).where(F.col("quantity").isNotNull())
    values = {}
    for r in priced.select("category", "quantity").collect():
        values.setdefault(r.category, []).append(r.quantity)
    assert set(got) == set(values)
    for category, qs in values.items():
        n = len(qs)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[category], column)
            assert v in qs
            assert sum(x <= v for x in qs) >= (q - 0.01) * n
            assert sum(x < v for x in qs) <= (q + 0.01) * n
