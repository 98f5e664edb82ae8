"""Merging new records into a stored table."""

from __future__ import annotations

from collections import Counter

import pytest

from lodestage.plans.record_jobs import fresh_warehouse
from lodestage.sources.merge import merge_records
from lodestage.sources.schemas import DeclaredColumn, DeclaredSchema

SCHEMA = DeclaredSchema((DeclaredColumn("text", "string", True), DeclaredColumn("number", "decimal(38,0)", False)))
BIG = 10 ** 37


def test_merge_replaces_rows_by_key_and_survives_failures(spark, monkeypatch):
    tables = fresh_warehouse(spark, "merge-test")
    frame = lambda rows: spark.sql("SELECT text, CAST(number AS DECIMAL(38,0)) AS number FROM {rows}",
                                   rows=spark.createDataFrame([(t, None if n is None else str(n)) for t, n in rows],
                                                              "text string, number string"))
    held = lambda: Counter((r.text, int(r.number)) for r in tables.read("m.r.records").collect())
    tables.load(frame([("a", 1), ("a", 1), ("b", BIG), ("c", BIG + 1), ("old", 2), ("older", 2)]), "m.r.records", schema=SCHEMA)
    new = frame([(None, 2), (None, 2), ("B", BIG), ("", 7), ("lost", None)])
    before, want = held(), Counter([("a", 1), ("a", 1), ("c", BIG + 1), (None, 2), (None, 2), ("B", BIG), ("", 7)])

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "replace_rows", stop)
        with pytest.raises(RuntimeError, match="before the switch"):
            merge_records(tables, new, "m.r.records", "number", SCHEMA)
    assert held() == before
    for _ in range(2):
        rejects = merge_records(tables, new, "m.r.records", "number", SCHEMA).rejects
        assert held() == want and [(r.text, r.failed_column) for r in rejects.collect()] == [("lost", "number")]
    merge_records(tables, frame([("lost", None)]), "m.r.records", "number", SCHEMA)
    assert held() == want and not tables.schema_of("m.r.records").column("number").nullable
    with pytest.raises(ValueError, match="may be NULL"):
        merge_records(tables, new, "m.r.records", "text", SCHEMA)
