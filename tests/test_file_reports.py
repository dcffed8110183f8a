"""Redeliveries and header layouts of landed files, on files made up for the test."""

import datetime as dt

from quayside.plans import landing


def test_redeliveries_and_header_layouts(spark, scratch):
    header = b"product_category_name,product_category_name_english\n"
    files = [
        (1, "c/1.csv", 3, header + b"a,b\n"), (2, "c/1.csv", 1, header + b"a,b\n"), (3, "c/1.csv", 2, header + b"a,b\n"),
        (4, "c/1.csv", 4, header + b"a,c\n"), (5, "c/2.csv", 5, b"\xef\xbb\xbfproduct_category_name\r\na\r\n"), (6, "c/3.csv", 6, b""),
    ]
    rows = [(i, "stg_category_name_translation", path, dt.datetime(2018, 1, day), body) for i, path, day, body in files]
    spark.createDataFrame(
        rows, "file_id long, target_table string, file_path string, arrived_at timestamp_ntz, body binary"
    ).write.parquet(f"{scratch}/landing_files.parquet")

    again = {(r.file_id, r.first_file_id, r.copies_before) for r in landing.redelivered_files(spark, scratch).collect()}
    assert again == {(3, 2, 1), (1, 2, 2)}
    layouts = {(r.header, r.files, r.first_arrived.day, r.last_arrived.day, r.matches_target)
               for r in landing.header_variants_report(spark, scratch).collect()}
    assert layouts == {(header.decode().strip(), 4, 1, 4, True), ("product_category_name", 1, 5, 5, False)}
