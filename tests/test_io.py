"""Round trips: CSV quirks, typed ingest, JDBC, SQL views, dashboard publishing and keyed merges."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from marketlens.operators.merge import commit_version, committed_versions
from marketlens.plans.maintenance import compact_reviews, current_reviews, merge_reviews
from marketlens.schema import SCHEMAS
from marketlens.sources import publish
from marketlens.sources.files import read_csv_table, read_table, read_tables


def write_bytes(path: str, data: bytes) -> None:
    with open(path, "wb") as handle:
        handle.write(data)


def test_csv_with_bom_crlf_extra_column_and_no_final_newline(spark, scratch):
    # Invented rows; the layout mimics a real extract.
    text = (
        "﻿customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state,extra\r\n"
        "c1,u1,01001, sao paulo ,SP,x\r\n"
        "c2,u2,20000,rio,RJ,y"
    )
    path = os.path.join(scratch, "customers.csv")
    write_bytes(path, text.encode("utf-8"))
    rows = [tuple(r) for r in read_csv_table(spark, path, "customers").orderBy("customer_id").collect()]
    assert rows == [("c1", "u1", "01001", " sao paulo ", "SP"), ("c2", "u2", "20000", "rio", "RJ")]


def test_csv_blank_timestamp_is_null_and_malformed_fails(spark, scratch):
    header = ",".join(SCHEMAS["store_orders"].fieldNames())
    good = os.path.join(scratch, "good.csv")
    write_bytes(good, (header + "\r\no1,c1,delivered,2018-01-20 10:00:00,,,,2018-03-01 00:00:00").encode())
    row = read_csv_table(spark, good, "store_orders").first()
    assert row.order_approved_at is None and row.order_purchase_timestamp == dt.datetime(2018, 1, 20, 10)
    bad = os.path.join(scratch, "bad.csv")
    write_bytes(bad, (header + "\r\no1,c1,delivered,not a time,,,,2018-03-01 00:00:00").encode())
    with pytest.raises(Exception):
        read_csv_table(spark, bad, "store_orders").collect()


def test_publish_finishes_only_missing_datasets(spark, data_root, scratch):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    target = os.path.join(scratch, "dashboard")
    chosen = {name: publish.DASHBOARD_DATASETS[name] for name in ("payment_method_counts", "customer_growth", "kpi_summary")}
    # A run that stopped after its first dataset.
    publish.publish_dashboard_datasets(spark, t, target, "monday", {"payment_method_counts": chosen["payment_method_counts"]})
    stamp = os.path.getmtime(os.path.join(target, "payment_method_counts", "v=0000000001", "_SUCCESS"))
    counts = dict(map(tuple, publish.publish_dashboard_datasets(spark, t, target, "monday", chosen).collect()))
    assert os.path.getmtime(os.path.join(target, "payment_method_counts", "v=0000000001", "_SUCCESS")) == stamp
    for name, build in chosen.items():
        assert counts[name] == build(t).count()
    assert not [p for p in os.listdir(target) if "staging" in p]


def test_publish_replaces_an_earlier_run(spark, scratch):
    def publish_types(run: str, *types: str) -> int:
        rows = spark.createDataFrame([(kind,) for kind in types], "payment_type string")
        return publish.publish_dashboard_datasets(spark, None, scratch, run, {"types": lambda _: rows}).first().rows_written

    assert publish_types("monday", "boleto") == 1
    assert publish_types("tuesday", "boleto", "voucher", "debit_card") == 3
    # A repeated run keeps what it completed.
    assert publish_types("tuesday", "boleto") == 3
    kept = publish.read_published(spark, scratch, "types")
    assert sorted(r.payment_type for r in kept.collect()) == ["boleto", "debit_card", "voucher"]
    assert publish_types("wednesday", "boleto", "voucher") == 2
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, scratch, "other")


def test_readers_find_the_old_result_until_the_new_one_is_whole(spark, scratch, monkeypatch):
    datasets = lambda *types: {"types": lambda _: spark.createDataFrame([(kind,) for kind in types], "kind string")}
    read = lambda: sorted(r.kind for r in publish.read_published(spark, scratch, "types").collect())
    publish.publish_dashboard_datasets(spark, None, scratch, "monday", datasets("old"))
    for step in ("mark", "move_into_place"):

        def stop(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as patched:
            patched.setattr(publish, step, stop)
            with pytest.raises(KeyboardInterrupt):
                publish.publish_dashboard_datasets(spark, None, scratch, "tuesday", datasets("new", "new"))
        assert read() == ["old"]
    publish.publish_dashboard_datasets(spark, None, scratch, "tuesday", datasets("new", "new"))
    assert read() == ["new", "new"]


def test_refresh_reports_changes_and_removes_what_it_replaced(spark, scratch):
    def datasets(**columns):
        return {k: lambda _, v=v: spark.createDataFrame([(x,) for x in v], "x int") for k, v in columns.items()}

    made = []
    publish.publish_dashboard_datasets(spark, None, scratch, "a", datasets(same=[1, 2, 2], swapped=[1, 1, 2], none=[]), made)
    report = publish.refresh_dashboard_datasets(spark, None, scratch, "b", datasets(same=[2, 1, 2], swapped=[1, 2, 2], none=[None]), made)
    assert {tuple(r) for r in report.collect()} == {("same", 3, 3, False), ("swapped", 3, 3, True), ("none", 0, 1, True)}
    for name in ("same", "swapped", "none"):
        assert os.listdir(os.path.join(scratch, name)) == ["v=0000000002"]
    # Another process doesn't know who wrote a version, so it leaves it.
    publish.refresh_dashboard_datasets(spark, None, scratch, "c", datasets(same=[5]))
    assert len(os.listdir(os.path.join(scratch, "same"))) == 2


def test_review_merge_is_idempotent_and_keeps_the_winner(spark, scratch):
    schema = SCHEMAS["order_reviews"]
    early, late = dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 1)
    batch = spark.createDataFrame(
        [
            ("r1", "o1", 3, None, "old", early, early),
            ("r1", "o1", 4, None, "new", early, late),
            ("r1", "o1", 4, None, "new", early, late),
            ("r2", "o2", None, None, None, early, early),
        ],
        schema,
    )
    table = os.path.join(scratch, "reviews")
    first = sorted(map(tuple, merge_reviews(spark, table, batch, 1).collect()), key=str)
    second = sorted(map(tuple, merge_reviews(spark, table, batch, 2).collect()), key=str)
    assert first == second
    assert [r for r in first if r[0] == "r1"] == [("r1", "o1", 4, None, "new", early, late)]
    assert len(first) == 2
    assert committed_versions(spark, table) == [1, 2]
    assert commit_version(spark, table, 2, batch) is False
    assert compact_reviews(spark, table) is True and compact_reviews(spark, table) is False
    assert sorted(map(tuple, current_reviews(spark, table).collect()), key=str) == first


def test_csv_review_text_may_span_lines(spark, scratch):
    # Invented review with a quoted CRLF line break inside the message.
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
    body = 'r1,o1,5,,"linha um\r\nlinha dois",2018-01-01 00:00:00,2018-01-02 10:00:00'
    path = os.path.join(scratch, "order_reviews.csv")
    write_bytes(path, (header + "\r\n" + body).encode("utf-8"))
    rows = read_csv_table(spark, path, "order_reviews").collect()
    assert len(rows) == 1 and rows[0].review_comment_message == "linha um\r\nlinha dois"


def test_csv_review_text_with_lf_file_endings(spark, scratch):
    # Invented review; this file uses LF line ends while the message keeps a CRLF.
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
    body = 'r1,o1,5,,"a\r\nb",2018-01-01 00:00:00,2018-01-02 10:00:00\nr2,o2,4,,plain,2018-01-01 00:00:00,2018-01-02 10:00:00\n'
    path = os.path.join(scratch, "order_reviews_lf.csv")
    write_bytes(path, (header + "\n" + body).encode("utf-8"))
    got = {r.review_id: r.review_comment_message for r in read_csv_table(spark, path, "order_reviews").collect()}
    assert got == {"r1": "a\r\nb", "r2": "plain"}


def test_csv_files_of_one_extract_may_end_lines_differently(spark, scratch):
    """Reviews made up for the test, with quoted and unquoted text in each file."""
    folder = os.path.join(scratch, "order_reviews.csv")
    os.makedirs(folder)
    head = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
    rows = ['{0}1,o,5,,plain,2018-01-01 00:00:00,2018-01-02 03:04:05', '{0}2,o,1,,"two\r\nlines, ""quoted""\nend",2018-01-01 00:00:00,2018-01-02 03:04:05']
    for name, end, mark, final in (("a", "\n", "", True), ("b", "\r\n", "\ufeff", True), ("c", "\r\n", "", False), ("d", "\n", "\ufeff", False)):
        text = mark + end.join([head] + [r.format(name) for r in rows]) + end * final
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = read_table(spark, scratch, "order_reviews", "csv").collect()
    want = {f"{n}1": "plain" for n in "abcd"} | {f"{n}2": 'two\r\nlines, "quoted"\nend' for n in "abcd"}
    assert {r.review_id: r.review_comment_message for r in got} == want
    assert {r.review_answer_timestamp.second for r in got} == {5} and len(got) == 8
