"""Staging loads from hand-written CSV bytes (every input here is made up for the test)."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.functions.nulls import NULL_TOKENS
from quayside.plans import staging
from quayside.schemas import DatasetSpec
from quayside.session import work_database
from quayside.sinks import tables

AB = DatasetSpec("ab", "t_ab", "ab.csv", "raw_ab", ("a", "b"))


def write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def load(spark, scratch, database, data, spec=AB, **kw):
    path = write(scratch, "in.csv", data)
    table = f"{database}.{spec.table}"
    return staging.refresh(spark, spec, path, table, **kw), table


def test_bom_header_is_dropped(spark, scratch, database):
    out, t = load(spark, scratch, database, b"\xef\xbb\xbfa,b\n1,x")
    assert out.status == "ok" and out.rows_loaded == 1
    assert spark.table(t).columns == ["a", "b"]
    assert rows(spark, t) == [("1", "x")]


def test_quoted_commas_quotes_and_newlines(spark, scratch, database):
    out, t = load(spark, scratch, database, b'a,b\n1,"x ""y"", z\nw"\n')
    assert out.status == "ok"
    assert rows(spark, t) == [("1", 'x "y", z\nw')]


def test_backslash_blank_lines_and_spaces_kept(spark, scratch, database):
    out, t = load(spark, scratch, database, b'a,b\n"c:\\",x\n\n5, s \n')
    assert out.status == "ok"
    assert rows(spark, t) == [("5", " s "), ("c:\\", "x")]


def test_crlf_inside_quotes_becomes_lf(spark, scratch, database):
    out, t = load(spark, scratch, database, b'a,b\r\n1,"x\r\ny"\r\n')
    assert rows(spark, t) == [("1", "x\ny")]


def test_invalid_utf8_becomes_replacement_char(spark, scratch, database):
    out, t = load(spark, scratch, database, b"a,b\n1,s\xe3o\n")
    assert out.status == "ok"
    assert rows(spark, t) == [("1", "s\ufffdo")]


def test_short_record_pads_with_null(spark, scratch, database):
    out, t = load(spark, scratch, database, b"a,b\n1,2\n3\n")
    assert out.status == "ok"
    assert rows(spark, t) == [("1", "2"), ("3", None)]


@pytest.mark.parametrize("data", [b"a,b\n1,2\n4,5,6\n", b"a,b\n4,5,6\n", b'a,b\n7,"",\n'])
def test_long_record_rejects_dataset_and_keeps_old_table(spark, scratch, database, data):
    first, t = load(spark, scratch, database, b"a,b\nold,row\n")
    assert first.status == "ok"
    out, _ = load(spark, scratch, database, data)
    assert out.status == "parse_error"
    assert rows(spark, t) == [("old", "row")]


def test_null_tokens_become_null_and_lookalikes_stay(spark, scratch, database):
    cells = [t for t in NULL_TOKENS if t] + ["none", "na", " NULL"]
    body = "a,b\n" + "\n".join(f"{i},{c}" for i, c in enumerate(cells)) + "\n"
    out, t = load(spark, scratch, database, body.encode())
    got = dict(rows(spark, t))
    assert out.rows_loaded == len(cells)
    nulls = [k for k, v in got.items() if v is None]
    assert len(nulls) == len(NULL_TOKENS) - 1
    assert sorted(v for v in got.values() if v is not None) == sorted(["none", "na", " NULL"])


def test_columns_bind_by_name(spark, scratch, database):
    out, t = load(spark, scratch, database, b"b,a\nB,A\n")
    assert rows(spark, t) == [("A", "B")]
    out, t = load(spark, scratch, database, b"b\nB\n")
    assert rows(spark, t) == [(None, "B")]


@pytest.mark.parametrize("header", [b"a,c\n1,2\n", b"A,b\n1,2\n", b"a,a\n1,2\n"])
def test_unknown_or_repeated_names_reject(spark, scratch, database, header):
    out, _ = load(spark, scratch, database, header)
    assert out.status == "schema_mismatch"


def test_header_only_loads_zero_rows(spark, scratch, database):
    out, t = load(spark, scratch, database, b"a,b\n")
    assert out.status == "ok" and out.rows_loaded == 0
    assert spark.table(t).count() == 0


def test_refresh_twice_equals_once_and_append_doubles(spark, scratch, database):
    data = b"a,b\n1,x\n1,x\n2,y\n"
    load(spark, scratch, database, data)
    out, t = load(spark, scratch, database, data)
    assert out.rows_loaded == 3 and spark.table(t).count() == 3
    out, t = load(spark, scratch, database, data, append=True)
    assert out.status == "ok" and spark.table(t).count() == 6


def test_failed_write_keeps_previous_table(spark, scratch, database):
    load(spark, scratch, database, b"a,b\nold,row\n")

    def fail(df):
        return df.withColumn("a", F.raise_error(F.lit("made-up failure for the test")))

    out, t = load(spark, scratch, database, b"a,b\n1,2\n3,4\n", before_write=fail)
    assert out.status == "write_error"
    assert rows(spark, t) == [("old", "row")]
    out, t = load(spark, scratch, database, b"a,b\n1,2\n", append=True, before_write=fail)
    assert out.status == "write_error"
    assert rows(spark, t) == [("old", "row")]


def test_zero_byte_and_missing_files_in_a_manifest(spark, scratch, database):
    good = write(scratch, "good.csv", b"a,b\n1,2\n")
    empty = write(scratch, "empty.csv", b"")
    specs = [
        DatasetSpec("e", "t_empty", "empty.csv", "raw_e", ("a", "b")),
        DatasetSpec("m", "t_missing", "missing.csv", "raw_m", ("a", "b")),
        DatasetSpec("g", "t_good", "good.csv", "raw_g", ("a", "b")),
    ]
    tables.recreate_table(spark, f"{database}.t_empty", specs[0].schema)
    report = staging.load_manifest(
        spark, [(specs[0], empty), (specs[1], os.path.join(scratch, "missing.csv")), (specs[2], good)],
        database,
    )
    got = {r.table_name: (r.status, r.rows_loaded) for r in report.collect()}
    assert got == {"t_empty": ("parse_error", 0), "t_missing": ("missing_source", 0), "t_good": ("ok", 1)}
    assert spark.catalog.tableExists(f"{database}.t_empty")


def test_interrupted_swap_is_restored(spark, database):
    t = f"{database}.swap"
    spark.createDataFrame([("1",)], "a string").write.saveAsTable(t)
    spark.sql(f"ALTER TABLE {database}.swap RENAME TO {database}.swap__previous")
    tables.restore_interrupted(spark, t)
    assert [r.a for r in spark.table(t).collect()] == ["1"]


def test_reconciling_matches_repeated_rows_and_shuffles_each_row_once(spark):
    expected = spark.createDataFrame([("1", None), ("1", None), ("2", "x"), ("3", "")], "a string, b string")
    staged = spark.createDataFrame([(None, "1"), ("x", "2"), ("x", "2"), (None, "3")], "b string, a string")
    found = staging.reconcile("t", expected, staged)
    assert [tuple(r) for r in found.collect()] == [("t", 4, 4, 2, 2)]
    assert [tuple(r) for r in staging.reconcile("t", expected.limit(0), staged.limit(0)).collect()] == [("t", 0, 0, 0, 0)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan


def test_inferred_load_renders_the_verbatim_tables_without_parsing_again(spark, scratch, database):
    good = write(scratch, "good.csv", b"a,b\n01,1.50\n01,1.50\nNA,x\n,\n")
    none = write(scratch, "none.csv", b"a,b\n")
    specs = [
        DatasetSpec("g", "t_good", "good.csv", "raw_g", ("a", "b")),
        DatasetSpec("n", "t_none", "none.csv", "raw_n", ("a", "b")),
        DatasetSpec("m", "t_missing", "missing.csv", "raw_m", ("a", "b")),
    ]
    entries = list(zip(specs, [good, none, os.path.join(scratch, "missing.csv")]))
    verbatim = staging.load_manifest(spark, entries, database)
    staged = staging.staged_entries(spark, entries, verbatim, database)
    assert staged[2] == entries[2]
    from_files, from_tables = work_database(spark, "files"), work_database(spark, "tables")
    reports = [
        sorted(map(tuple, staging.load_manifest(spark, given, db, mode=staging.INFERRED).select(
            "table_name", "status", "rows_loaded").collect()))
        for given, db in ((entries, from_files), (staged, from_tables))
    ]
    assert reports[0] == reports[1] == [("t_good", "ok", 4), ("t_missing", "missing_source", 0), ("t_none", "ok", 0)]
    stored = [Counter(map(tuple, spark.table(f"{db}.t_good").collect())) for db in (from_files, from_tables)]
    assert stored[0] == stored[1] == Counter({("1.0", "1.50"): 2, (None, "x"): 1, (None, None): 1})
    plan = staging.staged_frame(spark, *staged[0], staging.INFERRED)._jdf.queryExecution().sparkPlan().toString()
    assert "Scan csv" not in plan and "parquet" in plan


def test_differences_take_the_types_that_an_inferred_load_has_stored(spark, scratch, database):
    out, inferred = load(spark, scratch, database, b"a,b\n01,1.50\n01,1.50\nNA,x\n", mode=staging.INFERRED)
    types = staging.stored_types(spark, inferred)
    assert types == {"a": "float", "b": "string"}
    assert staging.stored_types(spark, f"{database}.absent") == {}
    verbatim = spark.createDataFrame([("01", "1.50"), ("01", "1.50"), (None, "x")], "a string, b string")
    for known in (types, {}):
        found = staging.inferred_differences(spark, verbatim, AB, known).collect()
        assert [tuple(r) for r in found] == [("t_ab", "a", "01", "1.0", 2)]
