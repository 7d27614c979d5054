"""Invoice typing, cleansing and monthly totals on hand-made lines."""

from __future__ import annotations

import datetime as dt
import math

from tidewater.operators import activity, invoices


def _raw(spark, rows):
    # Made-up invoice lines, every field as text.
    full = [(no, "S1", "desc", q, d, p, "C1", "UK") for no, q, d, p in rows]
    return spark.createDataFrame(full, invoices.RAW_SCHEMA)


def test_typing_rules(spark):
    raw = _raw(spark, [("100", "2", "05-03-2021 8.26", "2.50"), ("C101", "-1", "06-03-2021 14.05", "2.50"),
                       ("102", "x", "5-3-2021 9.00", "1.00"), ("103", "3.0", "31-02-2021 9.00", "NaN"),
                       ("104", "+4", "n/a", None)])
    rows = invoices.type_lines(raw).collect()
    assert [r.InvoiceNo for r in rows] == [100, None, 102, 103, 104]
    assert [r.Quantity for r in rows] == [2, -1, None, None, None]
    assert rows[0].InvoiceTimestamp == dt.datetime(2021, 3, 5, 8, 26)
    assert rows[0].partition_date == dt.date(2021, 3, 5)
    assert [r.InvoiceTimestamp for r in rows[2:]] == [None, None, None]
    assert math.isnan(rows[3].UnitPrice) and rows[4].UnitPrice is None


def test_gold_on_hand_rows(spark):
    raw = _raw(spark, [("100", "2", "05-03-2021 8.26", "2.50"), ("100", "1", "05-03-2021 08.26", "4.00"),
                       ("C101", "-1", "06-03-2021 14.05", "2.50"), ("102", "x", "06-03-2021 9.00", "1.00"),
                       ("103", "1", "06-03-2021 9.00", "NaN"), ("104", "3", "31-02-2021 9.00", "1.00")])
    silver = invoices.cleanse(invoices.type_lines(raw))
    assert silver.count() == 4
    gold = {(r.year, r.month): tuple(r)[2:] for r in invoices.monthly_sales(silver).collect()}
    assert gold == {(2021, 3): (2, 6.5, 2), (None, None): (3, 3.0, 1)}
    unique = {(r.year, r.month): r.unique_orders for r in invoices.monthly_unique_orders(silver).collect()}
    assert unique == {(2021, 3): 1, (None, None): 1}
    report = [(r.year, r.month) for r in invoices.monthly_report(invoices.monthly_sales(silver)).collect()]
    assert report == [(2021, 3), (None, None)]


def test_exact_revenue_does_not_keep_float_noise(spark):
    raw = _raw(spark, [("1", "3", "01-01-2021 1.00", "38970.01")])
    gold = invoices.monthly_sales(invoices.cleanse(invoices.type_lines(raw))).collect()[0]
    assert gold.total_revenue == 116910.03


def test_top_users_break_ties_by_id_null_first(spark):
    # Made-up events: three users tie on two events, a NULL user among them.
    rows = [(u,) for u in ["b", "b", None, None, "a", "a", "c"]]
    events = spark.createDataFrame(rows, "user_id string")
    top = [tuple(r) for r in activity.top_users(events, k=3).collect()]
    assert top == [(None, 2), ("a", 2), ("b", 2)]
