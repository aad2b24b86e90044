"""Keep a store's CSV tables at fixed paths for readers that do not support manifests.

After a manifest is committed, the files it replaces move to ``_superseded/`` and its new files move to their table's
folder. The manifest lists these moves per file, so they can be resumed at any time and never touch a current file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from cohortloom.errors import PreconditionError
from cohortloom.runtime import filesystem

# Maps each CSV table's fixed folder to the folders that contain its data.
TableLocations = Mapping[str, Sequence[str]]


def plan_moves(
    spark: SparkSession,
    root: str,
    version: int,
    old: TableLocations,
    new: TableLocations,
) -> dict:
    """Build the manifest entries for moving from the ``old`` table locations of ``version`` to the ``new`` ones."""
    for table_path in (f"{root}/{table_dir}" for table_dir in new.keys() - old.keys()):
        if filesystem.list_data_files(spark, table_path):
            raise PreconditionError(
                f"{table_path} holds files that this store did not write."
            )
    superseded_dirs = [
        table_dir for table_dir in old if table_dir not in new.get(table_dir, ())
    ]
    return {
        "retired": {
            table_dir: f"_superseded/{table_dir}-{version}"
            for table_dir in superseded_dirs
        },
        "retired_files": {
            table_dir: filesystem.list_data_files(spark, f"{root}/{table_dir}")
            for table_dir in superseded_dirs
        },
        "drafts": {
            data_dir: table_dir
            for table_dir, data_dirs in new.items()
            for data_dir in data_dirs
            if data_dir != table_dir
        },
    }


def apply_pending_moves(spark: SparkSession, root: str, manifest: Mapping) -> None:
    """Apply any file moves in the manifest that have not completed yet."""
    for table_dir, file_names in manifest.get("retired_files", {}).items():
        filesystem.move_into(
            spark,
            f"{root}/{table_dir}",
            f"{root}/{manifest['retired'][table_dir]}",
            set(file_names),
        )
    for pending_dir, table_dir in manifest["drafts"].items():
        filesystem.move_into(spark, f"{root}/{pending_dir}", f"{root}/{table_dir}")
