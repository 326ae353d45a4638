"""Reports and exports must hold every row, whatever the number of offenders or the form of the table."""

import json
import os

from skyshelf import jobs
from skyshelf.plans import analyses


def test_ingest_reads_a_table_of_part_files(spark, data_root, tmp_path):
    one = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(os.path.join(one, "feed_pages.parquet"))
    pages.repartition(5).write.parquet(str(tmp_path / "feed_pages.parquet"))
    want = sorted(map(tuple, jobs.landed_page_ingest(spark, one).collect()))
    assert want and sorted(map(tuple, jobs.landed_page_ingest(spark, str(tmp_path)).collect())) == want


def test_scores_of_zero_give_null(spark, data_root):
    catalog = spark.read.parquet(os.path.join(data_root, "sf0.001", "instance_catalog.parquet"))
    priced = catalog.where("cloud = 'aws' and price_hour > 0").select("instance").distinct().limit(3).collect()
    names = [r.instance for r in priced]
    scores = spark.createDataFrame([(n, b, 0.0 if k else 5.0) for k, n in enumerate(names) for b in ("s", "t")],
                                   "instance string, benchmark string, value double")
    times = analyses.normalized_query_time_value(catalog, scores, "t", names[0], ()).collect()
    assert all((r.normalized is None) == (r.value == 0) for r in times)
    ratios = analyses.normalized_benchmark_value(catalog, scores, "s", names[1], ()).collect()
    assert all(r.normalized is None for r in ratios)
