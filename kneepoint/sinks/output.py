"""Manage a job's output directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kneepoint.execution import Scratch
from kneepoint.folder import HadoopFolder
from kneepoint.functions.text import extract_group
from kneepoint.scope import Scope
from kneepoint.session import new_folder
from kneepoint.sinks.files import write_files
from kneepoint.sinks.table import Table


class Output:
    """The tables and file trees written by one job.

    Reuse the same ``path`` to rerun or resume a job. If omitted, the job starts from scratch in a
    new directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path or new_folder(spark))

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", key, partition_by)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(name).replace(df).read()

    def compact(self) -> None:
        """Compact each table into a single commit. Run periodically, while no job is writing."""
        for name in HadoopFolder(self.spark, self.path).names_in(""):
            self.table(name).compact()

    def publish(
        self,
        name: str,
        chunks: DataFrame | Sequence[DataFrame],
        into: str | None = None,
        scope: Scope = Scope(),
    ) -> DataFrame:
        """Write a file tree and return its manifest, which is stored as table ``<name>_files``.

        A full publish creates a new version, ``<name>/edition-N``, that supersedes the previous one
        once complete. With ``into``, files are instead written directly under that directory,
        overwriting any with the same name.

        A publish limited to a ``scope`` rewrites that subtree in place and, if the tree already
        exists, the files in its ancestor directories. All other files are unchanged.

        Files are never deleted. On an in-place rewrite, stale files are removed from the manifest
        and recorded in the table ``<name>_retired``.
        """
        manifest_table = self._listing(name)
        previous_root = self.root(name)
        chunk_dfs = [chunks] if isinstance(chunks, DataFrame) else chunks
        version_paths = (
            f"{self.path}/{name}/edition-{n}"
            for n in count(manifest_table.next_number())
        )
        next_version_path = next(
            path
            for path in version_paths
            if not HadoopFolder(self.spark, path).exists()
        )
        root = into or (not scope.is_everything and previous_root) or next_version_path
        is_in_place = HadoopFolder(self.spark, root).path == previous_root
        in_scope = scope.touches("folder") if is_in_place else scope.covers("folder")
        scoped_dfs = [
            _with_folder_keys(df).filter(in_scope).select(df.columns)
            for df in chunk_dfs
        ]
        if not is_in_place:
            with self._written(scoped_dfs, root) as files:
                return manifest_table.replace(files).read()
        self.amend(
            name,
            scoped_dfs,
            root,
            outdated=_with_folder_keys(manifest_table.read()).filter(in_scope),
        )
        return self.files(name)

    def amend(
        self,
        name: str,
        chunk_dfs: Sequence[DataFrame],
        root: str,
        outdated: DataFrame | None = None,
    ) -> None:
        """Update files in the tree at ``root`` and retire any ``outdated`` files not rewritten."""
        with self._written(chunk_dfs, root) as files:
            if outdated is not None:
                retired_files = outdated.select(files.columns).join(
                    files, "path", "left_anti"
                )
                self.table(f"{name}_retired", ["root", "path"]).upsert(
                    retired_files, removed=files
                )
            self._listing(name).upsert(files, removed=outdated)

    def files(self, name: str) -> DataFrame:
        """Return a published tree's current manifest: ``root``, ``path`` and ``size_bytes``."""
        return self._listing(name).read()

    def root(self, name: str) -> str | None:
        """Return the root directory of a tree's current files, or None if it has no files."""
        first_row = self._listing(name).exists() and self.files(name).first()
        return first_row.root if first_row else None

    def _listing(self, name: str) -> Table:
        return self.table(f"{name}_files", ["path"])

    @contextmanager
    def _written(
        self, chunk_dfs: Sequence[DataFrame], root: str
    ) -> Iterator[DataFrame]:
        """Write DataFrames serially so only one has shuffle files at a time; yield the manifest."""
        with Scratch(self.spark) as scratch:
            manifests = [scratch.hold(write_files(df, root)) for df in chunk_dfs]
            yield reduce(DataFrame.union, manifests)


def _with_folder_keys(files: DataFrame) -> DataFrame:
    """Add ``campaign_id`` and ``folder`` columns parsed from ``path``."""
    campaign_id_expr = f"try_cast({extract_group('path', '^campaign-([^/]+)')} AS bigint) AS campaign_id"
    return files.selectExpr(
        "*", campaign_id_expr, f"{extract_group('path', '(?s)/(.*)/')} AS folder"
    )
