"""Streaming ingest: restarts, re-delivered pages and late (older) pages."""

import os
from datetime import date, datetime

from skyshelf.streaming.ingest import latest_buckets, read_current, start_ingest

SCHEMA = ("page_id bigint, provider string, feed string, region string, snapshot_date date, "
          "fetched_at timestamp, url string, body string")


def _write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_late_and_repeated_pages(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    d = date(2025, 1, 1)
    # Made-up pages: one URL fetched three times, the oldest arriving last.
    new = (2, "ovh", "price_list", "FR", d, datetime(2025, 1, 3), "u1", "bbbb")
    mid = (1, "ovh", "price_list", "FR", d, datetime(2025, 1, 2), "u1", "aaa")
    old = (3, "ovh", "price_list", "FR", d, datetime(2025, 1, 1), "u1", "c")
    other = (4, "ecb", "eur_rates", "global", d, datetime(2025, 1, 1), "u2", None)
    schema = spark.createDataFrame([], SCHEMA).schema

    _write(spark, src, [mid, other])
    start_ingest(spark, src, table, ckpt, schema, file_glob="*.parquet").awaitTermination()
    _write(spark, src, [new, mid])
    start_ingest(spark, src, table, ckpt, schema, file_glob="*.parquet").awaitTermination()
    _write(spark, src, [old])
    start_ingest(spark, src, table, ckpt, schema, file_glob="*.parquet").awaitTermination()

    out = {r.url: r for r in read_current(spark, table).collect()}
    assert out["u1"].page_id == 2 and out["u1"].body_length == 4 and out["u1"].versions == 3
    assert out["u2"].versions == 1 and out["u2"].body_length is None


def test_a_read_touches_each_url_once(spark, tmp_path):
    """Made-up pages of nine URLs in six batches; one batch is repeated as if it had been stopped before its end."""
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    d, schema = date(2025, 1, 1), spark.createDataFrame([], SCHEMA).schema
    for k in range(6):
        _write(spark, src, [(10 * k + u, "ovh", "price_list", "FR", d, datetime(2025, 1, k + 1), f"u{u}", "x" * k) for u in range(k, 9)])
        start_ingest(spark, src, table, ckpt, schema, buckets=3).awaitTermination()
        if k == 3:
            os.remove(os.path.join(table, "batch=3", "_SUCCESS"))
            os.remove(os.path.join(ckpt, "commits", "3"))
            if os.path.exists(crc := os.path.join(ckpt, "commits", ".3.crc")):
                os.remove(crc)
    paths = latest_buckets(spark, table).values()
    assert len(paths) == 3 and spark.read.parquet(*paths).count() == 9
    got = {r.url: (r.page_id, r.versions, r.body_length) for r in read_current(spark, table).collect()}
    assert got == {f"u{u}": (10 * min(u, 5) + u, min(u, 5) + 1, min(u, 5)) for u in range(9)}
