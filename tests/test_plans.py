"""Plan shape: Python never evaluates rows, nothing is a cartesian product, scans read only
the columns a query needs, and small-table joins are broadcast."""

import pytest

from ledgerstar.plans import intake, published, raw_layer


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    raw_layer.silver_clean, raw_layer.fact_transactions, raw_layer.dim_customer,
    raw_layer.batch_quality_profile, raw_layer.late_arrival_report,
    published.weekday_channel_type_totals, published.fact_orphan_keys,
    published.high_value_transactions, intake.landing_line_errors, intake.assign_batches,
])
def test_no_python_and_no_cartesian_product(spark, data_dir, fn):
    text = plan(fn(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_are_pruned(spark, data_dir):
    text = plan(raw_layer.parquet_scan(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<TransactionID:string>" in text
    text = plan(published.daily_totals(spark, f"{data_dir}/sf0.001"))
    assert ("ReadSchema: struct<customer_key:string,date_key:int,TransactionAmount:double>"
            in text)
    assert "PushedFilters: [IsNotNull(date_key)]" in text


def test_small_dimensions_are_broadcast(spark, data_dir):
    text = plan(published.weekday_channel_type_totals(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("fn", [raw_layer.silver_clean, raw_layer.dim_customer,
                                published.account_activity_summary, published.daily_totals,
                                published.top_accounts_share])
def test_groups_are_reduced_before_the_shuffle(spark, data_dir, fn):
    """A hot key (one account with a third of all rows, or the NULL-ID group) is combined
    map-side: every hash exchange sits above a partial aggregate."""
    text = plan(fn(spark, f"{data_dir}/sf0.001"))
    assert "partial_" in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert "partial_" in lines[i + 1] or "partial_" in lines[i + 2], line
