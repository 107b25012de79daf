"""Session settings and small files replaced in one step."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rapport import session


def test_cluster_sessions_must_name_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(cluster)


def test_settings_are_left_alone_unless_given(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert session.build_session().conf.get("spark.sql.shuffle.partitions") == before


def test_replaced_text(spark, scratch):
    for text in ("1", "2"):
        session.replace_text(spark, f"{scratch}/CURRENT", text)
        assert spark.read.text(f"{scratch}/CURRENT").collect()[0][0] == text
    assert session.list_names(spark, scratch) == ["CURRENT"]
