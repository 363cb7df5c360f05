"""Test stored tables and scratch space."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from tillroll.common.scratch import CHECKPOINT_DIR_KEY, scratch_scope, materialise

SCHEMA = "key string, amount bigint"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(materialise(spark.range(3), "kept"))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_dir = get_table_dir(materialise(spark.range(3), "freed"))
        raise ZeroDivisionError
    assert unscoped_dir.exists() and not scoped_dir.exists()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_dir.is_relative_to(checkpoint_dir.removeprefix("file:"))
