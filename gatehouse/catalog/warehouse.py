"""Branches of a set of tables, kept in Spark's own catalog.

Each branch is a namespace ``<prefix>_<branch>`` of external Parquet tables.
Data lives under ``<root>/data/<table>/<write-id>/``; a written directory is
never modified again, so

* forking a branch registers the published locations again (no data copied),
* writing to a branch stores a new directory and repoints only that branch,
* publishing repoints the published table at the directory that was audited,
* discarding drops the branch's namespace; the published tables are untouched.

Readers that resolved a table before a publish keep reading the old files.
A staged table remembers the location it forked from, so a publish can refuse
when the published table moved in the meantime (another publisher won). The
catalog is whatever the session uses: in-memory for one application, or a
shared metastore to carry branches across applications.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "main"
FORKED_FROM = "gatehouse.forked_from"
_NAME = re.compile(r"[a-z0-9_]+")


class BranchError(RuntimeError):
    """Unknown branch, invalid branch name, or a refused branch operation."""


class PublishConflict(BranchError):
    """The published table changed after the branch forked from it."""


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables with branches, rooted at a folder shared by the cluster."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str | None = None,
        default_branch: str = MAIN,
        buckets: dict[str, tuple[int, list[str]]] | None = None,
    ) -> None:
        """``buckets`` maps a table to (bucket count, key columns): its files are
        written hash-bucketed on the keys and the catalog declares the bucketing,
        so joins on those keys read the table without shuffling it."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = dict(buckets or {})
        self.prefix = prefix or "gh" + uuid.uuid4().hex[:10]
        self._check_name(self.prefix)
        self.default_branch = default_branch
        if not self.branch_exists(MAIN):
            self._create_namespace(MAIN)

    # -- names ------------------------------------------------------------------------

    @staticmethod
    def _check_name(name: str) -> None:
        if not isinstance(name, str) or not _NAME.fullmatch(name):
            raise BranchError(f"invalid name {name!r}: use lower-case letters, digits and '_'")

    def namespace(self, branch: str) -> str:
        self._check_name(branch)
        return f"{self.prefix}_{branch}"

    def qualified(self, table: str, branch: str | None = None) -> str:
        self._check_name(table)
        return f"{self.namespace(branch or self.default_branch)}.{table}"

    def _create_namespace(self, branch: str) -> None:
        ns = self.namespace(branch)
        location = f"{self.root}/catalog/{ns}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION {_quote(location)}")

    # -- inspection -------------------------------------------------------------------

    def branch_exists(self, branch: str) -> bool:
        return self.spark.catalog.databaseExists(self.namespace(branch))

    def _require_branch(self, branch: str) -> None:
        if not self.branch_exists(branch):
            raise BranchError(f"unknown branch {branch!r}")

    def tables(self, branch: str | None = None) -> list[str]:
        branch = branch or self.default_branch
        self._require_branch(branch)
        rows = self.spark.sql(f"SHOW TABLES IN {self.namespace(branch)}").collect()
        return sorted(r["tableName"] for r in rows if not r["isTemporary"])

    def table_exists(self, table: str, branch: str | None = None) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table, branch))

    def location(self, table: str, branch: str | None = None) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table, branch)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        raise BranchError(f"table {table!r} has no location")

    def _forked_from(self, table: str, branch: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table, branch)}").collect()
        for row in rows:
            if row["key"] == FORKED_FROM:
                return row["value"]
        return None

    # -- reads ------------------------------------------------------------------------

    def read(self, table: str, branch: str | None = None) -> DataFrame:
        """The table as ``branch`` (default: the session's default branch) sees it."""
        branch = branch or self.default_branch
        self._require_branch(branch)
        if not self.table_exists(table, branch):
            raise BranchError(f"table {table!r} does not exist on branch {branch!r}")
        return self.spark.table(self.qualified(table, branch))

    # -- writes -----------------------------------------------------------------------

    def _new_dir(self, table: str) -> str:
        return f"{self.root}/data/{table}/{uuid.uuid4().hex}"

    def _register(self, table: str, branch: str, schema: T.StructType, location: str,
                  forked_from: str | None = None) -> None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        props = f" TBLPROPERTIES ({_quote(FORKED_FROM)} = {_quote(forked_from)})" if forked_from else ""
        clustered = ""
        if table in self.buckets:
            count, keys = self.buckets[table]
            clustered = f" CLUSTERED BY ({', '.join(f'`{k}`' for k in keys)}) INTO {int(count)} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table, branch)} ({cols}) USING parquet{clustered} "
            f"LOCATION {_quote(location)}{props}"
        )

    def write_files(self, table: str, df: DataFrame, location: str, records_per_file: int | None = None,
                    cluster: bool = False) -> None:
        """Write ``df`` as ``table``'s files at ``location`` (bucketed if the table is).

        ``cluster`` first hash-partitions arbitrary input on the bucket keys, so
        each task writes one bucket's file (used for initial loads; staged
        writes arrive already partitioned by the upsert).
        """
        if cluster and table in self.buckets:
            count, keys = self.buckets[table]
            df = df.repartition(int(count), *keys)
        writer = df.write
        if records_per_file:
            writer = writer.option("maxRecordsPerFile", records_per_file)
        if table not in self.buckets:
            writer.parquet(location)
            return
        # Bucketed files are only written through a catalog table; a scratch
        # entry is created for the write and dropped after it (its files stay).
        count, keys = self.buckets[table]
        # Its namespace is no branch's, so staged rows are never listed beside published tables.
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS writes_{self.prefix}")
        scratch = f"writes_{self.prefix}.w{uuid.uuid4().hex}"
        writer.bucketBy(int(count), *keys).format("parquet").option("path", location).saveAsTable(scratch)
        self.spark.sql(f"DROP TABLE {scratch}")

    def create_table(self, table: str, schema: T.StructType, branch: str = MAIN) -> bool:
        """Create an empty typed table unless it exists; returns whether it was created."""
        self._require_branch(branch)
        if self.table_exists(table, branch):
            return False
        location = self._new_dir(table)
        self.write_files(table, self.spark.createDataFrame([], schema), location)
        self._register(table, branch, schema, location)
        return True

    def write(self, table: str, df: DataFrame, branch: str, partition_rows: int | None = None) -> str:
        """Store ``df`` as the new contents of ``table`` on ``branch``; returns the new location.

        The data is written to a fresh directory first; the branch is repointed
        only after the write committed, so a failed write changes nothing.
        Writing to the published branch is refused: only a publish moves it.
        """
        if branch == MAIN:
            raise BranchError("main is written only by publishing a branch")
        self._require_branch(branch)
        location = self._new_dir(table)
        self.write_files(table, df, location, partition_rows)
        self.repoint(table, branch, location, df.schema)
        return location

    def repoint(self, table: str, branch: str, location: str, schema: T.StructType | None = None) -> None:
        """Point ``table`` on ``branch`` at an already written directory.

        If the files' columns differ from the catalog's, the entry takes ``schema``.
        """
        if self.table_exists(table, branch):
            columns = [(f.name, f.dataType.simpleString()) for f in schema.fields] if schema else None
            if columns and columns != self.spark.table(self.qualified(table, branch)).dtypes:
                forked = self._forked_from(table, branch)
                self.spark.sql(f"DROP TABLE {self.qualified(table, branch)}")  # external: its files stay
                self._register(table, branch, schema, location, forked_from=forked)
                return
            self.spark.sql(f"ALTER TABLE {self.qualified(table, branch)} SET LOCATION {_quote(location)}")
        else:
            if schema is None:
                raise BranchError(f"table {table!r} is new on {branch!r}; a schema is needed")
            self._register(table, branch, schema, location)

    def load(self, table: str, df: DataFrame, branch: str = MAIN) -> str:
        """Initial load of a table (used to seed a catalog); also allowed on main."""
        self._require_branch(branch)
        location = self._new_dir(table)
        self.write_files(table, df, location, cluster=True)
        self.repoint(table, branch, location, df.schema)
        return location

    # -- branches ---------------------------------------------------------------------

    def open_branch(self, branch: str) -> None:
        """A new branch without tables, for a writer that attaches its own with :meth:`repoint`."""
        if self.branch_exists(branch):
            raise BranchError(f"branch {branch!r} already exists")
        self._create_namespace(branch)

    def create_branch(self, branch: str, source: str = MAIN) -> bool:
        """Fork ``source`` into ``branch`` unless it exists; returns whether it was created.

        An existing branch is kept as it is, with its staged contents.
        """
        if self.branch_exists(branch):
            return False
        self._require_branch(source)
        self._create_namespace(branch)
        for table in self.tables(source):
            location = self.location(table, source)
            schema = self.spark.table(self.qualified(table, source)).schema
            # A branch of a branch publishes both branches' changes, so it keeps the first fork's base.
            forked_from = location if source == MAIN else self._forked_from(table, source)
            self._register(table, branch, schema, location, forked_from=forked_from)
        return True

    def changed_tables(self, branch: str, into: str = MAIN) -> dict[str, tuple[str, str | None, str | None]]:
        """Tables whose branch location differs from the published one:
        name -> (branch location, forked-from location, published location)."""
        self._require_branch(branch)
        self._require_branch(into)
        moves = {}
        for table in self.tables(branch):
            staged = self.location(table, branch)
            forked = self._forked_from(table, branch)
            published = self.location(table, into) if self.table_exists(table, into) else None
            if staged == published or staged == forked:
                continue
            moves[table] = (staged, forked, published)
        return moves

    def publish(self, branch: str, into: str = MAIN) -> list[str]:
        """Make the branch's changed tables the published ones, all or none.

        Only tables the branch changed move. If the published side of any of
        them moved since the fork, nothing moves and :class:`PublishConflict`
        is raised. Publishing again is a no-op. The branch is kept.
        """
        if branch == into:
            raise BranchError("cannot publish a branch into itself")
        moves = self.changed_tables(branch, into)
        conflicts = [t for t, (_, forked, published) in moves.items() if published != forked]
        if conflicts:
            raise PublishConflict(f"{into} changed {conflicts} after {branch!r} forked")
        before = {t: self.spark.table(self.qualified(t, into)).schema for t, m in moves.items() if m[2]}
        begun = []
        try:
            for table, (staged, _, _) in moves.items():
                schema = self.spark.table(self.qualified(table, branch)).schema
                begun.append(table)
                self.repoint(table, into, staged, schema)
        except Exception:
            for table in begun:
                if table in before:
                    self.repoint(table, into, moves[table][2], before[table])
                else:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table, into)}")
            raise
        return sorted(moves)

    def discard(self, branch: str) -> None:
        """Drop a branch and its table entries; the published tables stay."""
        if branch == MAIN:
            raise BranchError("main cannot be discarded")
        self._require_branch(branch)
        self.spark.sql(f"DROP NAMESPACE {self.namespace(branch)} CASCADE")
