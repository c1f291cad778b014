"""Test intermediate storage paths, scratch cleanup and overwrite protection."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from tillroll.sources.workspace import (
    measured,
    resolve_output_folder,
    scratch,
    get_shared_folder,
    write_table,
)


def mock_session(master: str, conf: dict[str, str]) -> Mock:
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_each_run_gets_unique_folder_under_checkpoint_dir():
    spark = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and first.startswith("hdfs:///scratch/")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///scratch")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session("yarn", {}))


def test_local_session_defaults_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert get_shared_folder(mock_session("local[2]", {})).startswith(str(tmp_path))


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = measured(scratch_df)
        assert exists(scratch_df)
    assert exists(materialized_df) and not exists(scratch_df)


def test_write_table_does_not_overwrite_single_file_table(spark, tmp_path):
    path = tmp_path / "stored_facts.parquet"
    path.write_text("the only copy")
    with pytest.raises(FileExistsError, match="did not write"):
        write_table(spark.range(3), str(path))
    assert path.read_text() == "the only copy"


def test_write_table_does_not_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "all totals")
    sibling_path = str(tmp_path / "all total")
    stored_df = write_table(spark.range(3), path)
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(stored_df.filter("id > 0"), path)
    for _ in range(2):
        assert write_table(stored_df, sibling_path).count() == 3
