"""File-system helpers on Hadoop's FileSystem API (HDFS, object stores, local).

Tables are written to a staging folder and renamed into place, so a table
exists either whole or not at all.  Nothing is ever deleted: a replaced
table is moved aside.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Written into a table's folder once all its files are there.
COMPLETE = "_complete"


class FileStore:
    """Existence checks and renames on the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def child_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty if it is missing)."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [status.getPath().getName() for status in fs.listStatus(p)]

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._fs(src)
        d, _ = self._fs(dst)
        parent = d.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return fs.rename(s, d)

    def complete(self, path: str) -> bool:
        """True if a table was moved to ``path`` as a whole.

        On an object store a rename copies file by file; the marker is written
        after the last one.
        """
        return self.exists(f"{path}/{COMPLETE}")

    def _mark(self, path: str) -> None:
        marker, fs = self._fs(f"{path}/{COMPLETE}")
        fs.create(marker, True).close()

    def write_once(self, df: DataFrame, path: str, staging_root: str) -> bool:
        """Write ``df`` to ``path`` unless a complete table is already there.

        Returns True when this call wrote the table.  A replayed write of the
        same data finds the table in place and skips it.
        """
        if self.complete(path):
            return False
        staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
        df.write.parquet(staging)
        if self.exists(path) and not self.rename(path, f"{staging}-partial"):
            raise OSError(f"could not move the partial table {path} aside")
        if not self.rename(staging, path):
            raise OSError(f"could not move {staging} to {path}")
        self._mark(path)
        return True

    def replace(self, df: DataFrame, path: str, staging_root: str, aside: str) -> None:
        """Write ``df`` to ``path``, moving any table already there to ``aside``.

        The new table is complete before it is renamed into place; the old
        one is kept, not deleted.
        """
        staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
        df.write.parquet(staging)
        if self.exists(path) and not self.rename(path, aside):
            raise OSError(f"could not move {path} aside to {aside}")
        if not self.rename(staging, path):
            raise OSError(f"could not move {staging} to {path}")
        self._mark(path)


class PartedTables:
    """Tables kept in parts, of which a commit writes only those that it changes.

    Rows carry their part in a column ``part``.  A version lists, for each part, the
    folders that hold it; versions are numbered on, and the highest complete one is
    current.  A commit first writes its rows to a folder of its own and then the next
    version, so a stopped commit changes nothing, and files of untouched parts are
    never copied.
    """

    _VERSION = "name string, part int, path string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.store = FileStore(spark)

    def _path(self, version: int) -> str:
        return f"{self.folder}/versions/v={version:09d}"

    def version(self) -> int:
        """The current version, 0 before the first commit."""
        names = self.store.child_names(f"{self.folder}/versions")
        found = sorted((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), reverse=True)
        return next((version for version in found if self.store.complete(self._path(version))), 0)

    def pieces(self) -> list[tuple[str, int, str]]:
        """Table, part and folder of everything that the current version holds."""
        version = self.version()
        if not version:
            return []
        return [tuple(row) for row in self.spark.read.schema(self._VERSION).parquet(self._path(version)).collect()]

    def read(self, name: str, schema: str, parts: Collection[int] | None = None) -> DataFrame:
        """A table, or some of its parts, as the current version holds it."""
        paths = [path for table, part, path in self.pieces() if table == name and (parts is None or part in parts)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, replaced: dict[str, tuple[DataFrame, Collection[int]]] | None = None,
               added: dict[str, DataFrame] | None = None, version: int | None = None) -> None:
        """Make a new version: whole parts replaced by new rows, and rows added to parts.

        ``version`` numbers a commit that may be repeated; if it is there already, or a
        later one is, nothing happens.
        """
        current = self.version()
        version = version or current + 1
        if version <= current:
            return
        run = f"{self.folder}/data/{uuid.uuid4().hex}"
        pieces = self.pieces()
        for name, (_, parts) in (replaced or {}).items():
            pieces = [piece for piece in pieces if piece[0] != name or piece[1] not in parts]
        written = [*((name, rows) for name, (rows, _) in (replaced or {}).items()), *(added or {}).items()]
        for number, (name, rows) in enumerate(written):
            path = f"{run}/{number}"
            rows.write.partitionBy("part").parquet(path)
            pieces += [(name, int(child[5:]), f"{path}/{child}") for child in self.store.child_names(path)
                       if child.startswith("part=")]
        listed = self.spark.createDataFrame(pieces, self._VERSION).coalesce(1)
        if not self.store.write_once(listed, self._path(version), f"{self.folder}/_staging"):
            raise OSError(f"another commit wrote version {version} of {self.folder}")


class RunningTotals:
    """Sums per key that batches add to, in parts.

    A batch adds small pieces to the parts that its keys fall in.  A part that has
    gathered ``most_pieces`` is folded into one, so reading the sums doesn't get slower
    with the number of batches, and folding rewrites no other part.
    """

    def __init__(self, tables: PartedTables, name: str, keys: Sequence[str], schema: str, most_pieces: int = 10):
        self.tables, self.name, self.keys, self.schema, self.most_pieces = tables, name, list(keys), schema, most_pieces

    def _summed(self, rows: DataFrame, *more: str) -> DataFrame:
        keys = [*self.keys, *more]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])

    def add(self, sums: DataFrame, part: Column, batch: int) -> None:
        """Add a batch's sums; a batch that was added before changes nothing."""
        pieces = Counter(part for name, part, _ in self.tables.pieces() if name == self.name)
        full = {part for part, n in pieces.items() if n >= self.most_pieces}
        folded = self._summed(self.tables.read(self.name, self.schema, full).withColumn("part", part.cast("int")), "part")
        self.tables.commit({self.name: (folded, full)} if full else None,
                           {self.name: sums.withColumn("part", part.cast("int"))}, batch + 1)

    def current(self) -> DataFrame:
        return self._summed(self.tables.read(self.name, self.schema))
