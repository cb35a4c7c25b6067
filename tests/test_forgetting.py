"""Forgetting users leaves what the warehouse would hold had their rows never existed."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

from castlake.plans import runs, warehouse
from tests.conftest import data_dir

NAMES = {"comment_audit": ["uuid"], "gift_events": ["from_uid", "to_uid"], "pay_orders": ["pay_account"],
         "live_view_hours": ["uid", "liveid"], "live_users": ["uid"], "user_profiles": ["uuid"],
         "play_log_lines": [], "live_channels": [], "live_rooms": []}


def _line_user(line):
    """The uuid in the first element of a line's payload."""
    try:
        payload = json.loads(line.split("\t")[7].replace("'", '"'))
        first = payload if isinstance(payload, dict) else payload[0]
        return str(first.get("uuid"))
    except (ValueError, IndexError, KeyError, AttributeError):
        return ""


def test_every_output_equals_one_built_without_their_rows(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name, columns in NAMES.items():
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        if name == "play_log_lines":
            rows = [r for r in df.collect() if not _line_user(r.value).startswith("f")]
            df = spark.createDataFrame(rows, df.schema)
        for column in columns:
            df = df.where(f"{column} is null or not {column} like 'f%'")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    found = {(r.output, r.date): (r.rows_before, r.rows_after) for r in warehouse.forget_users(spark, folder).collect()}
    for output in {o for o, _ in found}:
        df = getattr(runs, output)(spark, str(tmp_path))
        want = Counter(r.date if "date" in df.columns else None for r in df.collect())
        assert {d: after for (o, d), (_, after) in found.items() if o == output and after} == dict(want), output
    assert len({o for o, _ in found}) == 13 and any(b > a for b, a in found.values())


def test_forgetting_again_changes_nothing_and_rejects_are_clean(spark, tmp_path):
    folder = data_dir("sf0.001")
    warehouse.WarehouseRun(spark, folder, str(tmp_path)).rebuild()
    wh = warehouse.WarehouseRun(spark, folder, str(tmp_path), forgotten=lambda uuid: uuid.startswith("f"))
    wh.forget()
    assert all(r.rows_before == r.rows_after for r in wh.forget().collect())
    rejects = spark.read.parquet(str(tmp_path / "rejects/facts")).select("row").collect()
    assert rejects and not any(re.search(r'"(uuid|uid|from_uid|to_uid|pay_account)":"f', r.row) for r in rejects)
