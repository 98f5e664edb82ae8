"""Restoring many tables from one scan, and counting the words of a caller's own files."""

from __future__ import annotations

import os

import pytest

from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.plans.text_pipelines import text_files_word_counts
from lodestage.session import fresh_dir
from lodestage.sources.restore import restore_tables
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema


def test_tables_with_clashing_columns_are_restored_from_one_collection(spark):
    schemas = {
        "a.b.numbers": DeclaredSchema((DeclaredColumn("v", "decimal(3,0)", False),)),
        "a.b.texts": DeclaredSchema((DeclaredColumn("v", "varchar(2)", True), DeclaredColumn("w", "double", True))),
        "a.b.none": DeclaredSchema((DeclaredColumn("v", "boolean", True),))}
    rows = [("a.b.numbers", [" 12 "]), ("a.b.numbers", ["1234"]), ("a.b.numbers", [None]), ("a.b.texts", [" x", "1e3"]),
            ("a.b.texts", [" x", "1e3"]), ("a.b.texts", ["abc", "1"]), ("a.b.texts", ["a"]), ("a.b.other", ["1"])]
    unloaded = spark.createDataFrame([(name, "f", k, fields) for k, (name, fields) in enumerate(rows)],
                                     "source_table string, file_name string, row_no long, fields array<string>")
    warehouse = fresh_warehouse(spark, "restore-test")
    for _ in range(2):
        rejects = restore_tables(warehouse, unloaded, schemas, fresh_dir(spark, "restore-test"))
        held = {name: sorted(map(tuple, warehouse.read(name).collect())) for name in schemas}
        assert held == {"a.b.numbers": [(12,)], "a.b.texts": [(" x", 1000.0)] * 2, "a.b.none": []}
        assert sorted((r.row_no, r.position) for r in rejects.collect()) == [(1, 1), (2, 1), (5, 1), (6, 0), (7, None)]
        assert warehouse.schema_of("a.b.texts") == schemas["a.b.texts"]


def test_words_are_counted_in_the_matched_files_only(spark):
    root, output = fresh_dir(spark, "matched"), fresh_dir(spark, "matched-out")
    os.makedirs(f"{root}/in/below")
    os.makedirs(f"{root}/blank/below")
    for name, text in {"in/a.txt": "x y\n\nx", "in/b c+%41.md": "É1x\r\n", "in/below/c.txt": "hidden",
                       "blank/d.txt": "", "blank/below/e.txt": "hidden"}.items():
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    warehouse = fresh_warehouse(spark, "matched")
    count = lambda pattern: sorted(r.line for r in text_files_word_counts(warehouse, pattern, "a.b.counts", output).collect())
    for _ in range(2):
        assert count(f"{root}/in/*") == ["x: 3", "y: 1", "É: 1"]
    assert {(r.word, r["count"]) for r in warehouse.read("a.b.counts").collect()} == {("x", "3"), ("y", "1"), ("É", "1")}
    assert count(f"{root}/blank/*") == [] and warehouse.read("a.b.counts").count() == 0
    for nothing in ("/none/*", "/i*"):
        with pytest.raises(Exception, match="(?i)no file matches|PATH_NOT_FOUND|does not exist"):
            count(root + nothing)
