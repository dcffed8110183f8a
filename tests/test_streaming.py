"""The landing stream: a restart part way gives the same rows as one run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quayside.plans.landing import loaded_records
from quayside.session import work_database
from quayside.streaming import landing as streams


def _write_groups(spark, landing, folder, groups):
    for g in groups:
        landing.where(F.col("file_id").isin(g)).coalesce(1).write.mode("append").parquet(folder)


def test_restart_gives_exactly_once_rows(spark, sf001, scratch):
    landing = spark.read.parquet(os.path.join(sf001, "landing_files.parquet"))
    ids = [r.file_id for r in landing.orderBy("arrived_at", "file_id").select("file_id").collect()]
    half = len(ids) // 2
    src_a, src_b = os.path.join(scratch, "src_a"), os.path.join(scratch, "src_b")
    out_a, out_b = os.path.join(scratch, "out_a"), os.path.join(scratch, "out_b")
    ck_a, ck_b = os.path.join(scratch, "ck_a"), os.path.join(scratch, "ck_b")
    db_a, db_b = work_database(spark, "ingest_a"), work_database(spark, "ingest_b")
    _write_groups(spark, landing, src_a, [ids[:half], ids[half:]])
    streams.ingest_landing_stream(spark, src_a, db_a, out_a, ck_a)
    _write_groups(spark, landing, src_b, [ids[:half]])
    streams.ingest_landing_stream(spark, src_b, db_b, out_b, ck_b)
    _write_groups(spark, landing, src_b, [ids[half:]])
    streams.ingest_landing_stream(spark, src_b, db_b, out_b, ck_b)
    streams.ingest_landing_stream(spark, src_b, db_b, out_b, ck_b)
    key = lambda r: (r.file_id, r.record_no, r.target_table, tuple(sorted(r["values"].items())))
    a = sorted(map(key, loaded_records(spark, db_a).collect()))
    b = sorted(map(key, loaded_records(spark, db_b).collect()))
    assert a == b and len(a) > 0
    assert len({(x[0], x[1]) for x in b}) == len(b)


def test_each_path_is_taken_once_by_its_first_file(spark, scratch):
    """Paths come again in the same batch, in a later one and after a restart."""
    day, body = dt.datetime(2018, 1, 1), b"seller_id\nmade-up\n"
    batches = [[(3, "a", 2), (1, "a", 1), (2, "a", 1), (4, "b", 3)], [(5, "a", 4), (6, "c", 5)], [(7, "b", 6), (8, "d", 7), (9, "c", 8)]]
    source, database = os.path.join(scratch, "source"), work_database(spark, "first_files")
    for n, files in enumerate(batches):
        rows = [(i, "stg_sellers", path, day + dt.timedelta(hours=hour), body) for i, path, hour in files]
        spark.createDataFrame(rows, streams.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if n:
            streams.ingest_landing_stream(spark, source, database, os.path.join(scratch, "out"), os.path.join(scratch, "progress"))
    assert sorted(r.file_id for r in loaded_records(spark, database).collect()) == [1, 4, 6, 8]
