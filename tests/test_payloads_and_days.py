"""Play payloads that are not one object or one list, and stored days that become empty."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from castlake.plans import facts
from castlake.sinks.files import replace_days

GOOD = "{'act': 'aplay', 'aver': 'a-iphone-1', %s}"


def _checked(spark, payloads, folder="logs/2024/05/01/host1/a.log"):
    lines = [(folder, i, "\t".join(["202405011000", "1.1.1.1", *"-----", p])) for i, p in enumerate(payloads)]
    checks = facts.play_checks(spark.createDataFrame(lines, "log_path string, line_no long, value string"))
    return {r.line_no: r for r in checks.collect()}


def test_text_after_a_payload_makes_it_a_reject(spark):
    one = GOOD % "'uuid': 'u'"
    rows = _checked(spark, [one, f"[{one}]", f"[{one}] junk", f"{one},{one}", f"{one}]zzz"])
    assert [rows[i].reason for i in range(5)] == [None, None, "payload", "payload", "payload"]
    assert rows[2].line.endswith("junk")


def test_a_null_value_is_not_an_absent_key(spark):
    rows = _checked(spark, [GOOD % "'lid': null, 'sourceid': '77', 'uuid': null", GOOD % "'sourceid': '77'"])
    assert (rows[0].sourceId, rows[0].uuid, rows[0].did) == (None, None, "")
    assert (rows[1].sourceId, rows[1].uuid) == ("77", "")


def test_requested_days_without_rows_are_emptied(spark):
    path = tempfile.mkdtemp(prefix="castlake-test-") + "/table"
    days = [dt.date(2024, 5, d) for d in (1, 2, 3)]
    replace_days(spark.createDataFrame([(d, 1) for d in days], "date date, n int"), path, days[0])
    replace_days(spark.createDataFrame([(days[0], 2)], "date date, n int"), path, days[0], days[1])
    rows = spark.read.schema("n int, date date").parquet(path).collect()
    assert {r.date: r.n for r in rows} == {days[0]: 2, days[2]: 1}


def test_only_rejected_rows_keep_their_line(spark):
    rows = _checked(spark, [GOOD % "'uuid': 'u'", "junk", GOOD % f"'uuid': '{'u' * 300}'"])
    assert [rows[i].reason for i in range(3)] == [None, "payload", "length"]
    assert [rows[i].line is None for i in range(3)] == [True, False, False]


def test_a_payload_is_parsed_once_in_each_form(spark):
    assert str(facts.payload_items(F.col("payload"))).count("from_json") == 2


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([], "log_path string, line_no long, value string")
    plan = facts.play_checks(lines)._jdf.queryExecution().analyzed().toString()
    assert plan.count("split(value") == 1
