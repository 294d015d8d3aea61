from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import sorted_rows
from trackmill.runtime.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    materialize_for_reuse,
    scratch_path,
    short_lived_scratch,
)
from trackmill.session import scoped_settings


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    assert all(
        f"{checkpoint_dir or ''}/trackmill-" in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    before_df = materialize(spark.range(3), "numbers")
    with short_lived_scratch(spark):
        scoped_df = materialize(before_df, "numbers")
    after_df = materialize(before_df, "numbers")
    files = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (before_df, scoped_df, after_df)
    ]
    assert [path.exists() for path in files] == [True, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")


def test_only_large_inputs_are_materialized_for_reuse(spark, request):
    assert not materialize_for_reuse(spark.range(3), "numbers").inputFiles()
    request.getfixturevalue("at_scale")
    assert materialize_for_reuse(spark.range(3), "numbers").inputFiles()


def test_scoped_settings_are_restored_on_exit(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.trackmill.unset"]
    with scoped_settings(spark, dict.fromkeys(config_keys, "3")):
        assert [spark.conf.get(key) for key in config_keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]
