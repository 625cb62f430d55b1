"""Tests for resend detection within and across tasks, using synthetic corrupted data."""

import random

from tests.many_sales import generate_sales
from tests.support import measured_work
from tidyload.matching.resends import link_resends
from tidyload.plans.feeds import SALES_SCHEMA


def generate_sales_with_nulls(spark):
    rng, rows = random.Random(0), set()
    for sale in generate_sales(spark, n_products=10, n_days=40).collect() * 8:
        null_indices = rng.sample([1, 2, 4, 5, 6, 7, 8], rng.randrange(3))
        rows.add(
            tuple(None if i in null_indices else value for i, value in enumerate(sale))
        )
    return sorted(rows, key=repr)


def test_sales_are_not_shuffled_once_per_blocking_key(spark):
    rows = generate_sales_with_nulls(spark)
    with measured_work(spark) as metrics:
        assert link_resends(spark.createDataFrame(rows, SALES_SCHEMA)).count() == len(
            rows
        )
    assert metrics.shuffled_rows < 15 * len(rows)
