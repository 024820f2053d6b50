"""Check that staging a DataFrame cleans up its shuffle files."""

from pathlib import Path

import pytest
from claimweave.operators.stages import stage, stage_table


@pytest.mark.parametrize("store", [stage, stage_table])
def test_staging_cleans_up_shuffle_files(spark, store):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    staged = store(spark.range(1_000).repartition(3))
    assert any(list_shuffle_files() <= files_before for _ in range(500))
    assert len(staged.frame.collect()) == 1_000
