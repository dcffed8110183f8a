"""Rules of the staging engine that small inputs can break, on rows made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from quayside.functions.parsing import parse_timestamp, strip_accents, timestamp_form, zip5
from quayside.operators import classifier
from quayside.operators.components import connected_components
from quayside.operators.kmeans import kmeans
from quayside.operators.profile import canonical_double_text, infer_types, schema_profile, to_text
from quayside.operators.quality import money_form
from quayside.plans import analytics, staging
from quayside.plans.landing import file_checks
from quayside.schemas import MANIFEST
from quayside.sinks import tables
from quayside.sources.raw import read_raw
from quayside.streaming.landing import LANDING_SCHEMA, arrival_counts, monitor_arrivals


def test_components_of_a_long_chain_end_in_one(spark):
    links = [(i, i + 1) for i in range(300)] + [(None, 5), (500, 500)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(1, 301), 0)


@pytest.mark.parametrize("parser, text, want", [
    (lambda c: parse_timestamp(c).cast("string"), "2018-01-02 03:04:05", "2018-01-02 03:04:05"), (timestamp_form, "2018-01-02T03:04:05", "alternative"),
    (zip5, "1234", "01234"), (money_form, "12.50", "plain"), (money_form, "12,50", "comma"),
])
def test_a_final_line_break_is_part_of_a_cell(spark, parser, text, want):
    read = [r[0] for r in spark.createDataFrame([(text,), (text + "\n",)], "c string").select(parser(F.col("c"))).collect()]
    assert read[0] == want and read[1] in (None, "invalid", "other")


def test_types_and_counts_of_a_profile(spark):
    rows = [("7", "1.5", "True", "7", "NA", "7"), ("-8", "2", "false", "7\n", "nan", None), ("+9", ".3e5", "TRUE", "7", "", "8")]
    df = spark.createDataFrame(rows, "i string, f string, b string, broken string, missing string, gap string")
    types = ["integer", "float", "boolean", "string", "float", "float"]
    assert [r.inferred_type for r in infer_types(df, "t").orderBy("position").collect()] == types
    profile = schema_profile(df, "t").orderBy("position").collect()
    assert [(r.row_count, r.column_name, r.non_null, r.dtype) for r in profile] == list(zip([3] * 6, df.columns, [3, 3, 3, 3, 0, 2], types))


def test_a_report_reads_only_the_tables_it_needs(spark, sf001):
    plan = analytics.seller_revenue(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_replaced_partitioned_tables_keep_their_rows(spark, database):
    for n in (3, 5):
        rows = spark.range(20).withColumn("part", F.concat(F.lit("p/"), (F.col("id") % n).cast("string")))
        tables.replace_rows(rows, f"{database}.parted", partition_by=["part"])
        stored = spark.table(f"{database}.parted")
        assert stored.count() == 20 and stored.select("part").distinct().count() == n


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record, long", [
    ('4"x,5,6,7,8"y', True), ('"a,b",c,d,e', False), ('"a ""q"", b",c,d,e,f', True), ('a"b,c"d', False), ('"x",y,"z,z",w', False),
])
def test_a_long_record_rejects_the_dataset(spark, scratch, database, record, long, multiline):
    from dataclasses import replace

    sellers = replace(next(s for s in MANIFEST if s.table == "stg_sellers"), multiline=multiline)
    spark.createDataFrame([(",".join(sellers.columns) + "\n" + record,)], "value string").coalesce(1).write.text(f"{scratch}/csv")
    outcome = staging.refresh(spark, sellers, f"{scratch}/csv", f"{database}.sellers")
    assert outcome.status == ("parse_error" if long else "ok")


def test_classifier_scores_after_an_observed_write(spark, scratch, database):
    tables.replace_rows(spark.range(3), f"{database}.observed")
    rows = spark.createDataFrame([("bad broken late" if i % 3 == 0 else "good fine quick", float(i % 3 == 0), i) for i in range(60)],
                                 "text string, label double, id long")
    scored = classifier.score(classifier.train(rows, f"{scratch}/model"), rows, ["label"]).collect()
    assert min(r.p_low for r in scored if r.label) > max(r.p_low for r in scored if not r.label)


def test_low_score_reviews_are_ranked_first(spark, sf001):
    scored = analytics.low_score_review_classifier(spark, sf001)
    scores = F.trim("review_score")
    truth = read_raw(spark, sf001, "raw_order_reviews").where(scores.rlike("^[1-5]$")).select(
        "review_id", "order_id", scores.isin("1", "2").cast("double").alias("label")).distinct()
    assert classifier.roc_auc(scored.join(truth, ["review_id", "order_id"])) > 0.85


def test_empty_header_names_hide_no_missing_column(spark):
    rows = [(1, "stg_category_name_translation", "a.csv", None, b"product_category_name,,\nx,y,z\n")]
    landed = spark.createDataFrame(rows, "file_id long, target_table string, file_path string, arrived_at timestamp_ntz, body binary")
    checks = file_checks(landed).first()
    assert checks["missing_columns"] == ["product_category_name_english"] and checks["status"] == "schema_mismatch"
    assert len(checks["repeated_columns"]) == 1


@pytest.mark.parametrize("number, text", [
    (1e21, "1000000000000000000000.0"), (-1.25e25, "-12500000000000000000000000.0"), (1e-20, "0.00000000000000000001"),
    (3.5e-21, "0.0000000000000000000035"), (40.0, "40.0"), (58.9, "58.9"), (1e7, "10000000.0"), (0.0, "0.0"),
    (-1.05e-20, "-0.0000000000000000000105"), (12345678.9, "12345678.9"), (-0.0, "0.0"),
])
def test_numbers_are_written_without_exponent(spark, number, text):
    assert spark.range(1).select(canonical_double_text(F.lit(number))).first()[0] == text


def test_accents_go_in_every_script(spark):
    texts = ["São João", "Ηράκλειό", "йод", "é"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_accents(F.col("t"))).collect()
    assert [r[0] for r in got] == ["Sao Joao", "Ηρακλειο", "иод", "e"]


def test_kmeans_stops_at_the_clusters_of_its_last_round(spark):
    rnd = random.Random(3)
    points = [(f"{i:04d}", rnd.random(), rnd.random()) for i in range(200)]
    centers = [p[1:] for p in points[:4]]
    for _ in range(3):
        cluster = [min(range(4), key=lambda k: ((x - centers[k][0]) ** 2 + (y - centers[k][1]) ** 2, k)) for _, x, y in points]
        groups = [[p for p, c in zip(points, cluster) if c == k] for k in range(4)]
        centers = [(sum(p[1] for p in g) / len(g), sum(p[2] for p in g) / len(g)) for g in groups]
    got, _ = kmeans(spark.createDataFrame(points, "k string, x double, y double"), "k", "x", "y", 4, max_rounds=3)
    assert [r.cluster for r in got.orderBy("k").collect()] == cluster


def test_late_files_count_in_the_hour_they_arrived(spark, scratch):
    def land(*rows):
        columns = "file_id long, target_table string, file_path string, arrived_at string, body binary"
        frame = spark.createDataFrame([(i, "t", f"f{i}", at, body) for i, at, body in rows], columns)
        frame = frame.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
        spark.createDataFrame(frame.rdd, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        land((1, "2020-01-05 10:15:00", b"abc"))
        monitor_arrivals(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress")
        land((2, "2020-01-01 10:59:00", b""), (3, "2020-01-05 10:45:00", b"de"))
        for _ in range(2):  # a restart adds nothing
            monitor_arrivals(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress")
        got = {str(r.window_start): (r.files, r.bytes, r.empty_files) for r in arrival_counts(spark, f"{scratch}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2020-01-05 10:00:00": (2, 5, 0), "2020-01-01 10:00:00": (1, 0, 1)}


def test_number_columns_are_written_by_code_that_java_compiles(spark):
    numbers = spark.range(3).select(*[F.col("id").cast("string").alias(f"c{i}") for i in range(4)])
    written = to_text(numbers, dict.fromkeys(numbers.columns, "float"), normalized=True)
    code = spark._jvm.PythonSQLUtils.explainString(written._jdf.queryExecution(), "codegen")
    # Java leaves methods of more than 8,000 bytes to its interpreter.
    assert 0 < max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)) <= 8000
