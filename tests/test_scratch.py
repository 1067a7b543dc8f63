"""Test that a Workspace deletes only the scratch folders created within its scope."""

import pytest

from rewardlens.sources.scratch import ScratchTable, Workspace
from tests.support.session import list_scratch_folders


def test_workspace_removes_only_folders_created_in_scope(spark, tmp_path):
    existing_table = ScratchTable(spark.range(3))
    folders_before = list_scratch_folders(spark)
    with Workspace(spark):
        ScratchTable(existing_table.rows).rows.write.parquet(str(tmp_path / "result"))
        ScratchTable(existing_table.rows).discard()
    assert list_scratch_folders(spark) == folders_before
    assert (
        existing_table.rows.count()
        == spark.read.parquet(str(tmp_path / "result")).count()
        == 3
    )


def test_keep_transfers_table_ownership_to_parent_workspace(spark):
    folders_before = list_scratch_folders(spark)
    with Workspace(spark):
        with Workspace(spark) as inner_workspace:
            retained_table = inner_workspace.keep(
                ScratchTable(ScratchTable(spark.range(3)).rows)
            )
        assert (
            len(list_scratch_folders(spark) - folders_before) == 1
            and retained_table.rows.count() == 3
        )
    assert list_scratch_folders(spark) == folders_before


def test_workspace_cleans_up_and_propagates_exception(spark):
    folders_before = list_scratch_folders(spark)
    with pytest.raises(ZeroDivisionError), Workspace(spark):
        ScratchTable(spark.range(3))
        raise ZeroDivisionError
    assert list_scratch_folders(spark) == folders_before
