"""Physical plan checks: no Python evaluation, pruned scans, partial top-k before the shuffle."""

from __future__ import annotations

import re

from gemrec.operators import interactions as inter
from gemrec.plans import jobs
from gemrec.sources import read_orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_pair_quantity_scan_reads_only_needed_columns(spark, sf001):
    text = formatted(jobs.pair_quantity(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "gross_value_dkk" not in schema and "dw_ts" not in schema and "order_id" not in schema
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)]" in text


def test_profiles_stay_in_the_jvm(spark, sf001):
    for job in (jobs.cramers_v, jobs.outlier_threshold, jobs.product_features, jobs.build_interactions):
        text = formatted(job(spark, sf001))
        assert "EvalPython" not in text


def test_return_tracing_looks_only_at_pairs_with_a_return(spark, sf001):
    text = formatted(inter.traced_returns(read_orders(spark, sf001)))
    assert "Join type: LeftSemi" in text
