"""Physical plans: no Python evaluation, filters reach the scan, columns are pruned."""

from __future__ import annotations

import pytest

from tidewater import jobs

LAZY_JOBS = [
    jobs.event_type_counts, jobs.daily_event_counts, jobs.events_per_user, jobs.events_per_session,
    jobs.top_users, jobs.top_sessions, jobs.earliest_events_preview, jobs.event_activity_report,
    jobs.event_history_partition_counts, jobs.late_event_counts, jobs.approx_daily_unique_users,
    jobs.approx_events_per_user_percentiles, jobs.event_load_history, jobs.event_history_as_of,
    jobs.session_durations, jobs.recent_event_metrics, jobs.dead_letter_counts, jobs.events_by_country,
    jobs.weather_rejected_responses, jobs.weather_latest_by_location, jobs.contact_failed_uploads,
    jobs.landed_file_inventory, jobs.orders_in_region, jobs.revenue_by_region, jobs.revenue_in_month,
    jobs.unique_customers, jobs.units_sold, jobs.average_order_value, jobs.top_customers, jobs.top_region,
    jobs.invoice_monthly_report, jobs.invoice_monthly_unique_orders, jobs.dq_quality_gate, jobs.dq_check_backfill,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_month_filter_reaches_scan(spark, sf001):
    plan = _plan(jobs.revenue_in_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2024-02-01), LessThan(order_date,2024-03-01)]" in plan


def test_prefix_filter_reaches_scan(spark, sf001):
    assert "StringStartsWith(file_path,incoming/contacts/)" in _plan(jobs.landed_file_inventory(spark, sf001))


def test_region_filter_reaches_scan(spark, sf001):
    assert "EqualTo(region,Nordmark)" in _plan(jobs.orders_in_region(spark, sf001))


def test_reports_read_only_their_columns(spark, sf001):
    plan = _plan(jobs.invoice_monthly_report(spark, sf001))
    assert "ReadSchema: struct<invoice_no:string,quantity:string,invoice_date:string,unit_price:string>" in plan
    plan = _plan(jobs.events_per_user(spark, sf001))
    assert "ReadSchema: struct<user_id:string>" in plan
    plan = _plan(jobs.recent_event_metrics(spark, sf001))
    assert "ReadSchema: struct<message_id:bigint,payload:binary>" in plan


def test_payload_parsed_once(spark, sf001):
    plan = _plan(jobs.recent_event_metrics(spark, sf001))
    assert plan.count("parseJson") == 1


def test_aggregations_combine_before_the_shuffle(spark):
    # Made-up events where one user holds a third of the rows.
    rows = [("hot",)] * 300 + [(f"u{i}",) for i in range(600)]
    events = spark.createDataFrame(rows, "user_id string").repartition(8)
    from tidewater.operators import activity
    per_user = activity.events_per_user(events)
    plan = _plan(per_user)
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(user_id")
    top = {r.user_id: r.total_events for r in activity.top_users(events, 1).collect()}
    assert top == {"hot": 300}


def test_partitioned_writes_rebalance_on_the_partition_column(spark):
    from tidewater.sinks.tables import _balanced
    df = spark.range(100).selectExpr("id", "CAST(id % 3 AS INT) AS d")
    logical = _balanced(df, ["d"])._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions [d" in logical
