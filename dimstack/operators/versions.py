"""Tables that keep their place while loads replace them.

A table's folder holds one folder for each load and one small list for each version::

    load=000007/<column>=<value>/...   what the seventh load wrote
    _versions/000007                   the partition folders that make up the table since then

A load writes its own folder only, is checked there, and is published by putting its
list in place under its final name. Until then readers see the version before. Partitions
that a load doesn't touch are listed again where they are, so their files stay the same.

A load that stopped midway has no list. The next one over the same sources goes on in its
folder; after changed sources it starts anew.

Nothing is ever removed, so a running reader keeps its files. ``superseded`` names the
folders that the current version no longer needs, for whoever cleans up the storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimstack.operators.quality import assert_unique_key
from dimstack.sources.warehouse import (ROOT_FOLDER, list_names, partition_text, path_exists, put_in_place, read_text,
                                        shared_root, write_partitioned, write_text)


class LostRace(RuntimeError):
    """Another load published the version that this one was to become."""


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``place``, whole or partitioned by one column. ``keys`` are checked before each version."""

    spark: SparkSession
    place: str
    schema: T.StructType
    partition: str | None = None
    keys: Sequence[str] = ()

    def _loads(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, self.place) if n.startswith("load="))

    def versions(self) -> list[str]:
        """Numbers of the published versions, the current one last."""
        return sorted(n for n in list_names(self.spark, f"{self.place}/_versions") if n.isdigit())

    def folders(self) -> list[str]:
        """Folders of the current version, relative to the table's place."""
        found = self.versions()
        return read_text(self.spark, f"{self.place}/_versions/{found[-1]}").split() if found else []

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.StringType())])
        return (self.spark.read.schema(schema).option("basePath", self.place)
                .parquet(*[f"{self.place}/{f}" for f in folders]).select(*self.schema.names))

    def read(self, values: Iterable | None = None) -> DataFrame:
        """The current version, or only the partitions of some values; without any version an empty table."""
        names = None if values is None else {self._name(v) for v in values}
        return self._rows([f for f in self.folders() if names is None or f.rpartition("/")[2] in names])

    def _name(self, value) -> str:
        return f"{self.partition}={partition_text(value)}"

    def open_load(self, sources: str = "") -> str:
        """Folder for a new load, or that of a load over the same sources which was never published."""
        loads, published = self._loads(), self.versions()
        if sources and loads and loads[-1][5:] not in published:
            told = f"{self.place}/{loads[-1]}/_sources"
            if path_exists(self.spark, told) and read_text(self.spark, told) == sources:
                return f"{self.place}/{loads[-1]}"
        number = 1 + max((int(n) for n in [*published, *(x[5:] for x in loads)]), default=0)
        load = f"{self.place}/load={number:06d}"
        if sources:
            write_text(self.spark, f"{load}/_sources", sources)
        return load

    def publish(self, load: str, kept: Sequence[str] = (), within: str | None = None) -> DataFrame:
        """Make a written load, together with ``kept`` folders of earlier ones, the current version.

        ``within`` names the table's folder in a load that wrote other things beside it.
        """
        name = load.rpartition("/")[2]
        if within:
            own = [f"{name}/{within}"]
        elif self.partition:
            own = [f"{name}/{n}" for n in list_names(self.spark, load) if n.startswith(f"{self.partition}=")]
        else:
            own = [name]
        if self.keys:
            assert_unique_key(self._rows(own), self.keys, self.place.rpartition("/")[2])
        draft = f"{self.place}/_versions/_{uuid.uuid4().hex}"
        write_text(self.spark, draft, "\n".join(sorted([*kept, *own])))
        if not put_in_place(self.spark, draft, f"{self.place}/_versions/{name[5:]}"):
            raise LostRace(f"{self.place} already has a version {name[5:]}")
        return self.read()

    def replace(self, rows: DataFrame, values: Iterable | None = None, gathered: bool = False) -> DataFrame:
        """Write ``rows`` once and publish them as the whole table, or as the partitions of ``values`` alone.

        A listed partition without rows is gone afterwards. Keys are checked within what is written.
        ``gathered`` says that the rows come partition by partition already, so they aren't shuffled for that.
        """
        gone = None if values is None else {self._name(v) for v in values}
        kept = [] if gone is None else [f for f in self.folders() if f.rpartition("/")[2] not in gone]
        load = self.open_load()
        if self.partition and gathered:
            rows.select(*self.schema.names).write.partitionBy(self.partition).mode("overwrite").parquet(load)
        elif self.partition:
            write_partitioned(rows.select(*self.schema.names), load, self.partition)
        else:
            rows.select(*self.schema.names).write.parquet(load)
        return self.publish(load, kept)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows to a table without partitions; what it holds stays where it is."""
        load = self.open_load()
        rows.select(*self.schema.names).write.parquet(load)
        return self.publish(load, self.folders())

    def superseded(self) -> list[str]:
        """Folders of published loads that the current version doesn't use."""
        used, published = set(self.folders()), set(self.versions())
        found = []
        for load in self._loads():
            if load[5:] in published:
                names = [f"{load}/{n}" for n in list_names(self.spark, f"{self.place}/{load}") if "=" in n] or [load]
                found += sorted(n for n in names if n not in used)
        return found


def table_of(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, partition: str | None = None,
             keys: Sequence[str] = ()) -> VersionedTable:
    """The table ``name`` that is made from the sources in ``tables_dir``, always at the same place."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return VersionedTable(spark, f"{shared_root(spark)}/{ROOT_FOLDER}/tables/{source}/{name}", schema, partition, tuple(keys))
