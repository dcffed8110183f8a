"""Landing-folder parsing and checks on made-up file bodies."""

import datetime as dt
from urllib.parse import urlparse

from quayside.plans import landing
from quayside.sources.landing import parse_records

ORDERS_HEADER = (
    "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
    "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date"
)


def landing_frame(spark, files):
    rows = [
        (i + 1, t, p, dt.datetime(2018, 1, 1) + dt.timedelta(hours=h), b)
        for i, (t, p, h, b) in enumerate(files)
    ]
    return spark.createDataFrame(
        rows, "file_id long, target_table string, file_path string, arrived_at timestamp_ntz, body binary"
    )


FILES = [
    # Made-up files covering BOM, CRLF, quoting, blank lines, bad bytes and odd headers.
    ("stg_sellers", "s/1.csv", 0,
     b'\xef\xbb\xbfseller_state,seller_id\r\nSP,"a,1"\r\n\r\nRJ,"b ""q""\r\nx"\r\n'),
    ("stg_sellers", "s/2.csv", 1, b"seller_id,seller_city\ns1,s\xe3o\ns2\n"),
    ("stg_sellers", "s/3.csv", 2, b"seller_id,seller_id\nx,y\n"),
    ("stg_sellers", "s/4.csv", 3, b""),
    ("stg_sellers", "s/5.csv", 4, b"seller_id,Seller_City\nx,y\n"),
    ("stg_sellers", "s/6.csv", 5, b"seller_id\nx,y,z\nw"),
    ("stg_sellers", "s/1.csv", 6,
     b'\xef\xbb\xbfseller_state,seller_id\r\nSP,"a,1"\r\n\r\nRJ,"b ""q""\r\nx"\r\n'),
    ("stg_orders", "o/1.csv", 7, (ORDERS_HEADER + "\n").encode()),
]


def test_records_follow_quoting_and_keep_widths(spark):
    got = {(r.file_id, r.record_no): r.fields for r in parse_records(landing_frame(spark, FILES)).collect()}
    assert got[(1, 1)] == ["SP", "a,1"]
    assert got[(1, 2)] == ["RJ", 'b "q"\nx']
    assert got[(2, 1)] == ["s1", "s�o"]
    assert got[(2, 2)] == ["s2"]
    assert got[(6, 1)] == ["x", "y", "z"]
    assert got[(6, 2)] == ["w"]
    assert not any(k[0] in (4, 8) for k in got)


def test_file_checks_statuses_and_lists(spark):
    c = {r.file_id: r for r in landing.file_checks(landing_frame(spark, FILES)).collect()}
    assert (c[1].status, c[1].missing_columns) == ("ok", ["seller_zip_code_prefix", "seller_city"])
    assert (c[2].status, c[2].short_records) == ("ok", 1)
    assert (c[3].status, c[3].repeated_columns) == ("schema_mismatch", ["seller_id"])
    assert (c[4].status, c[4].reason, c[4].header_width) == ("parse_error", "empty_file", 0)
    assert (c[5].status, c[5].unknown_columns) == ("schema_mismatch", ["Seller_City"])
    assert (c[6].status, c[6].long_records, c[6].reason) == ("parse_error", 1, "long_records")
    assert (c[8].status, c[8].records) == ("ok", 0)


def test_bound_records_map_by_header_name(spark):
    lf = landing_frame(spark, FILES)
    vals = {(r.file_id, r.record_no): r["values"] for r in landing.bound_records(lf, landing.file_checks(lf)).collect()}
    assert vals[(1, 1)] == {"seller_id": "a,1", "seller_zip_code_prefix": None, "seller_city": None, "seller_state": "SP"}
    assert vals[(2, 2)]["seller_city"] is None


def test_batch_load_skips_redeliveries(spark, database):
    summary = {r.target_table: r for r in landing.landing_batch_load(spark, landing_frame(spark, FILES), database).collect()}
    s = summary["stg_sellers"]
    assert (s.files_loaded, s.files_rejected, s.files_skipped, s.rows_loaded) == (2, 4, 1, 4)
    assert spark.table(f"{database}.stg_sellers").count() == 4


def load_sellers(spark, database, *files):
    rows = [(i, "stg_sellers", f"s/{i}.csv", day and dt.datetime(2018, 1, day), body) for i, day, body in files]
    landed = spark.createDataFrame(
        rows, "file_id long, target_table string, file_path string, arrived_at timestamp_ntz, body binary"
    )
    landing.load_files(spark, landed, landing.file_checks(landed), database)


def test_loading_a_file_again_replaces_its_records_only(spark, database):
    # Made-up files: two arrive on one day, the third a day later.
    def load(*files):
        load_sellers(spark, database, *files)
        return sorted((r.file_id, r.record_no, r.seller_id) for r in spark.table(f"{database}.stg_sellers").collect())

    first = load((1, 1, b"seller_id\na\nb\n"), (2, 1, b"seller_id\nc\n"), (3, 2, b"seller_id\nd\n"))
    assert first == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")]
    assert load((1, 1, b"seller_id\ne\n")) == [(1, 1, "e"), (2, 1, "c"), (3, 1, "d")]
    assert load((3, 2, b"seller_id\n")) == [(1, 1, "e"), (2, 1, "c")]
    assert load((1, 1, b"seller_id\nlong,record\n")) == [(1, 1, "e"), (2, 1, "c")]


def test_a_load_reads_only_the_days_its_files_arrived_on(spark, database):
    # Made-up files, one without a time of arrival.
    load_sellers(spark, database, (1, 1, b"seller_id\na\n"), (2, 3, b"seller_id\nb\n"), (3, None, b"seller_id\nc\n"))
    stored = spark.table(f"{database}.stg_sellers")
    for path in stored.where("file_id = 1").select("_metadata.file_path").distinct().collect():
        with open(urlparse(path[0]).path, "wb") as f:
            f.write(b"deliberately damaged for the test")
    load_sellers(spark, database, (2, 3, b"seller_id\nnew\n"), (4, 5, b"seller_id\nd\n"))
    load_sellers(spark, database, (5, None, b"seller_id\ne\n"))
    spark.catalog.refreshTable(f"{database}.stg_sellers")
    later = spark.table(f"{database}.stg_sellers").where("arrived_on > date'2018-01-01' or arrived_on is null")
    assert sorted((r.file_id, r.seller_id) for r in later.collect()) == [(2, "new"), (3, "c"), (4, "d"), (5, "e")]


def test_merge_orders_one_at_a_time_equals_all_at_once(spark, database):
    def rec(file_id, arrived, no, oid, status):
        return (dt.datetime(2018, 1, arrived), file_id, no, oid, "c", status, None, None, None, None, None)

    schema = ("arrived_at timestamp_ntz, file_id long, record_no long, order_id string, customer_id string, "
              "order_status string, order_purchase_timestamp string, order_approved_at string, "
              "order_delivered_carrier_date string, order_delivered_customer_date string, "
              "order_estimated_delivery_date string")
    batches = [
        [rec(1, 1, 1, "a", "created"), rec(1, 1, 2, "b", "created"), rec(1, 1, 3, "a", "approved")],
        [rec(2, 2, 1, "a", "shipped"), rec(2, 2, 2, None, "x")],
        [rec(3, 2, 1, "b", "delivered")],
    ]
    one_by_one, at_once = f"{database}.one", f"{database}.all"
    for b in batches:
        landing.merge_orders(spark, spark.createDataFrame(b, schema), one_by_one)
    landing.merge_orders(spark, spark.createDataFrame([r for b in batches for r in b], schema), at_once)
    pick = lambda t: sorted((r.order_id, r.order_status, r.file_id) for r in spark.table(t).collect())
    assert pick(one_by_one) == pick(at_once) == [("a", "shipped", 2), ("b", "delivered", 3)]
