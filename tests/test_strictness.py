"""Text that only looks like a JSON object or a whole number. All of it is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json, parsing


@pytest.mark.parametrize(("text", "strict"), [
    ('{}', True), (' {"a": 1}\n', True), ('{"a": "#end"}', True), ('{},"#end"] x', False), ('{}] x', False), ('{}, 1', False), ('{} x', False), ('', False), (None, False)])
def test_one_json_value(spark, text, strict):
    frame = spark.createDataFrame([(text,)], "text string")
    row = json.with_json(frame, F.col("text"), "value").select(F.col("value").isNotNull()).first()
    assert row[0] == strict


@pytest.mark.parametrize("ending", ["", "\n", "\r\n", " ", " "])
def test_whole_numbers_and_times_end_with_their_text(spark, ending):
    frame = spark.createDataFrame([("123" + ending, "01-02-2021 9.30" + ending, "2024-03-01T10:00:00Z" + ending)], "n string, t string, iso string")
    n = F.col("n")
    row = frame.select(parsing.digits_int(n), parsing.signed_int(n), parsing.signed_long(n), F.when(parsing.is_signed_long(n), 1),
                       parsing.invoice_time(F.col("t")), parsing.iso_timestamp(F.col("iso"))).first()
    assert [v is not None for v in row] == [not ending] * 6
