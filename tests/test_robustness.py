"""Inputs that are unusual but legal. All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syncwright.functions.columns import match_key
from syncwright.operators.records import conform, flag_rejects, parse_records, project
from syncwright.operators.sites import settled_effects
from syncwright.plans import reports, similarity
from syncwright.streaming.jobs import mask_log_stream
from tests.conftest import data_dir


def test_match_keys_map_each_character_alone(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ ", "οδοσ"), ("İ", "i")], "a string, b string")
    assert rows.where(match_key("a") != match_key("b")).isEmpty()


def test_only_the_record_without_a_number_fails(spark):
    touches = spark.createDataFrame(
        [("atms", 0, 1, 0, 1, "x-1", "x-1", 9), ("atms", 0, 1, 1, 1, "x-1", "x-1", 5), ("atms", 0, 1, 2, 1, "x-2", "x-2", 9)],
        "entity string, seq long, snapshot_id long, ord long, batch_no long, code string, match_key string, owner int",
    )
    for name in ("local_code", "name", "address"):
        touches = touches.withColumn(name, F.lit("n"))
    touches = touches.withColumn("sucursal_id", F.lit(1)).withColumn("ciudad_id", F.lit(1))
    sites = spark.createDataFrame([("9-1", "2147483647", 9)], "CodigoPunto string, CodPuntoInterno string, ClienteId int")
    _, _, new, failed, _ = settled_effects(touches, sites, [])
    assert [(r.code, r.owner, r.number) for r in new.collect()] == [("x-1", 5, 50001)]
    assert sorted(r.ord for r in failed.collect()) == [0, 2]


def test_streams_read_tables_stored_as_folders(spark, out_dir):
    log = spark.read.parquet(f"{data_dir('odd')}/sync_log.parquet")
    log.repartition(3).write.parquet(f"{out_dir}/in/sync_log.parquet")
    assert mask_log_stream(spark, f"{out_dir}/in", f"{out_dir}/out").count() == log.count()


def test_all_feed_records_are_compared_by_name(spark, monkeypatch):
    feed = [
        (None, "901", "Zyqqa Uno SA", 1, 0), (None, "902", "Zyqqa Uno", 1, 1), (None, "903", "Zyqqa Dos", 1, 2),
        ("77001", "904", "Zyqqa Tres", 1, 3), ("77001", "905", "Zyqqa Cuatro", 1, 4), ("77002", "906", "Zyqqa Tres", 1, 5),
    ]
    rows = spark.createDataFrame(feed, "client_code string, tax_identification string, business_name string, snapshot_id long, ord long")
    monkeypatch.setattr(similarity, "conformed", lambda *_: rows)
    found = similarity.near_duplicate_clients(spark, data_dir("odd")).where("cluster LIKE 'zyqqa%'").collect()
    assert sorted(r.document for r in found) == [901, 902, 904, 906]


def test_active_flags_convert_by_their_kind(spark):
    values = {
        "true": True, '"TRUE"': True, '"false"': False, "null": None, "0": False, "1.5": True, "1e3": True, '"1"': True, '"+0"': False,
        '"1.5"': "bad", '"1e3"': "bad", '" 1 "': "bad", '" true "': "bad", '"yes"': "bad",
    }
    rows = [(1, i, f'{{"is_active": {v}}}') for i, v in enumerate(values)]
    parsed = parse_records(spark.createDataFrame(rows, "snapshot_id long, ord long, record string"), "clients")
    flags = {r.ord: r.reject_reason for r in flag_rejects(parsed, "clients").collect()}
    bits = {r.ord: "bad" if r.bad_bit else r.is_active for r in conform(project(parsed, "clients"), "clients").collect()}
    assert [flags[i] == "bad_bit" for i in range(len(values))] == [v == "bad" for v in values.values()]
    assert [bits[i] for i in range(len(values))] == list(values.values())


def test_masked_log_is_written(spark, out_dir):
    masked = reports.mask_sync_log(spark, data_dir("odd"), out_dir)
    assert masked.inputFiles()[0].split("version=")[0].endswith("/masked_sync_log/")
    assert masked.count() == spark.read.parquet(f"{data_dir('odd')}/sync_log.parquet").count()


def test_snapshots_without_objects_have_no_keys(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 0, "null"), (1, 1, "[]"), (2, 0, '{"code": "1-a"}')], "snapshot_id long, ord long, record string")
    monkeypatch.setattr(reports, "parsed", lambda spark, tables_dir, entity: parse_records(rows, entity))
    found = reports.approx_distinct_keys(spark, "").where("entity = 'points'").collect()
    assert sorted((r.snapshot_id, r.approx_keys) for r in found) == [(1, 0.0), (2, 1.0)]
