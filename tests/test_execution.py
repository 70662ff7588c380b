"""Tests for intermediate table storage, session settings, concurrent actions and scan pushdown."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from strandloom.errors import InputError
from strandloom.execution import (
    SKEW_SETTINGS,
    materialize_and_cleanup,
    materialize,
    get_checkpoint_root,
    run_concurrently,
)
from strandloom.operators.graph import visited_nodes
from strandloom.queries import samples
from strandloom.sources.tables import read_graph_tables
from strandloom.storage import Storage


def session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_scratch_tables_and_rejects_other_paths(spark, tmp_path):
    scratch_files = []

    def compute():
        df1, df2 = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(4)),
        )
        scratch_files.extend(df1.inputFiles() + df2.inputFiles())
        return df1.union(df2)

    assert materialize_and_cleanup(spark, compute).count() == 7
    assert scratch_files and not any(map(Storage(spark).exists, scratch_files))
    with pytest.raises(ValueError, match="not a scratch table"):
        Storage(spark).discard_scratch([str(tmp_path)])


def test_skew_join_optimization_is_enabled_unless_explicitly_disabled(spark, world_dir):
    ((key, value),) = SKEW_SETTINGS.items()
    spark.conf.set(key, "false")
    read_graph_tables(spark, world_dir)
    user_value = spark.conf.get(key)
    spark.conf.unset(key)
    read_graph_tables(spark, world_dir)
    assert (user_value, spark.conf.get(key)) == ("false", value)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session_without_checkpoint_folder(master))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoint_folder("local[2]")
    get_checkpoint_root(session)
    assert (
        Path(session.sparkContext.setCheckpointDir.call_args.args[0]).parent == tmp_path
    )


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "made up")
    try:
        assert run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
        ) == [3, "made up"]
    finally:
        sc.setLocalProperty("team", None)


def test_scans_push_down_genome_filter_and_prune_columns(spark, world_dir, capsys):
    visited_nodes(read_graph_tables(spark, world_dir).only_paths_of("ref")).explain(
        "formatted"
    )
    samples.distinct_kmers(spark, world_dir).explain("formatted")
    plans = capsys.readouterr().out
    assert "StringStartsWith(path,ref#)" in plans
    assert "ReadSchema: struct<path:string,node_id:bigint>" in plans
    assert "ReadSchema: struct<sample_id:string,seq:string>" in plans
