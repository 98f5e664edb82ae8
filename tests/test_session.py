"""Scratch folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from lodestage.session import fresh_dir, shared_dir


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root + "/lodestage/x-") and b.startswith(root)
