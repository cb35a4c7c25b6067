"""Batched loads into external relational tables.

Two ways out of Spark:

* ``write_jdbc`` — Spark's JDBC writer: each task inserts its rows in
  batches of ``batchsize`` within one transaction; a failing task is
  retried and the whole write fails if it keeps failing.
* ``export_batches`` — for targets where one bad batch must not stop the
  load: rows are cut into numbered batches, every batch is inserted and
  committed on its own from the executors, and the batches that fail come
  back as a DataFrame with their rows and the error, to be stored as a
  reject log. Retried tasks re-insert their batches, so the target table
  should enforce its key (or be cleared for the day first) to stay exact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.batching import number_within

EXPORT_LOG_SCHEMA = "date date, batch long, rows long, status string, error string, payload string"
LOG_COLUMNS = ["date", "batch", "rows", "status", "error", "payload"]


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000, mode: str = "append") -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_batches(df: DataFrame, connect: Callable[[], object], table: str,
                   batch_size: int = 10000, key: str = "uuid") -> DataFrame:
    """Insert ``df`` into ``table`` per day in batches of ``batch_size``; return the batch log.

    ``connect`` returns a DB-API connection on the executor (it is pickled
    with the task, so it must not capture driver-only state). The insert
    statement uses ``?`` placeholders (``paramstyle`` qmark). Each output row
    is one batch: its day, number, size, ``ok`` or ``failed``, the error,
    and for failed batches the rows as JSON.
    """
    columns = [c for c in df.columns]
    numbered = number_within(df, ["date"], key, "_pos").withColumn(
        "_batch", F.floor(F.col("_pos") / batch_size)).drop("_pos")
    grouped = numbered.repartition("date", "_batch").sortWithinPartitions("date", "_batch", key)
    placeholders = ", ".join("?" for _ in columns)
    statement = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({placeholders})"

    def insert(conn, day, batch, rows: pd.DataFrame) -> tuple:
        values = [tuple(_plain(v) for v in r)
                  for r in rows[columns].itertuples(index=False, name=None)]
        cur = conn.cursor()
        try:
            cur.executemany(statement, values)
            conn.commit()
            return (day, int(batch), len(values), "ok", None, None)
        except Exception as exc:
            conn.rollback()
            payload = json.dumps([list(map(str, v)) for v in values], ensure_ascii=False)
            return (day, int(batch), len(values), "failed", repr(exc), payload)
        finally:
            cur.close()

    def load(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by (date, batch) in Arrow chunks; a batch may
        # straddle two chunks, so the last batch of a chunk waits for the next.
        conn = connect()
        carry = None
        try:
            for part in parts:
                if carry is not None:
                    part = pd.concat([carry, part], ignore_index=True)
                if part.empty:
                    continue
                keys = list(part.groupby(["date", "_batch"], sort=True).groups)
                done, last = keys[:-1], keys[-1]
                logs = [insert(conn, d, b, part[(part["date"] == d) & (part["_batch"] == b)])
                        for d, b in done]
                carry = part[(part["date"] == last[0]) & (part["_batch"] == last[1])]
                if logs:
                    yield pd.DataFrame(logs, columns=LOG_COLUMNS)
            if carry is not None and len(carry):
                day, batch = carry.iloc[0]["date"], carry.iloc[0]["_batch"]
                yield pd.DataFrame([insert(conn, day, batch, carry)], columns=LOG_COLUMNS)
        finally:
            conn.close()

    return grouped.mapInPandas(load, EXPORT_LOG_SCHEMA)


def _plain(value):
    if hasattr(value, "item"):
        return value.item()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value
