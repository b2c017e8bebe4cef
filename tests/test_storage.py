from types import SimpleNamespace

import pytest

from rowlog.session import session_settings
from rowlog.storage import (
    FileSystem,
    materialize_and_count,
    resolve_output_folder,
    create_scratch_folder,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir.rpartition("/")[0] == FileSystem(spark, root).qualified(root)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_materialized_dataframe_is_read_from_files(spark):
    df = spark.range(10)
    materialized_df, odd_count = materialize_and_count(df, df.id % 2 == 1)
    assert (materialized_df.count(), odd_count) == (10, 5)
    assert materialized_df.inputFiles()


def test_rejects_non_empty_output_folder(spark, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError):
        resolve_output_folder(spark, str(tmp_path))
    assert (tmp_path / "earlier").exists()


def test_session_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.rowlog.unset": "x"}
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings
