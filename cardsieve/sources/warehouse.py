"""The raw, silver and gold layers: catalog schemas of external Parquet tables under one root.

Overwriting a Parquet table in place truncates it first, so a failed job would lose the last
successful load. New data is therefore written to a new snapshot directory, and the table's
catalog location is updated only after the write has committed::

    <root>/<layer>/<table>/snapshot-00000007/    tables that are fully overwritten
    <root>/<layer>/<table>/partitions/<key>=.../ tables that are overwritten per partition

Relations in the daily refresh are registered with their descriptions and column defaults.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cardsieve.descriptions import (
    COLUMN_DEFAULTS,
    COLUMN_DESCRIPTIONS,
    RELATION_DESCRIPTIONS,
)
from cardsieve.functions.literals import sql_literal, sql_name
from cardsieve.sources import files
from cardsieve.sources.scratch import scratch_path

LAYERS = ("raw", "silver", "gold")

_SNAPSHOT_PREFIX = "snapshot-"
_PARTITIONS_DIR = "partitions"
_SPLIT_SCHEMA_FILE = "_split_schema.json"
_SNAPSHOT_RETENTION_COUNT = 3


class Warehouse:
    """Tables and views addressed as ``layer.table``. Only one job may write to a table at a time.

    ``prefix`` is prepended to the layer names so that several warehouses, such as development
    and production, can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._own_snapshots: dict[str, list[str]] = defaultdict(list)

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Self:
        """Open a warehouse directory and register any tables missing from the catalog."""
        warehouse = cls(spark, root, prefix)
        for layer in LAYERS:
            warehouse._require_own_layer(layer)
        for relation in warehouse._stored_relations():
            if not warehouse.exists(relation):
                warehouse._register_stored(relation)
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, isolated warehouse in the shared scratch directory."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def name(self, relation: str) -> str:
        """Return the relation's prefixed catalog name, for use in SQL statements."""
        return f"{self.prefix}{relation}"

    def exists(self, relation: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(relation))

    def read(self, relation: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.name(relation))

    def publish_view(self, relation: str, query: str) -> None:
        """Create or replace a non-materialized view from a query."""
        self._create_layer(relation)
        columns = self.spark.sql(query).columns
        columns_ddl = ", ".join(
            f"{sql_name(name)} {_comment_clause(relation, name)}" for name in columns
        )
        view_ddl = f"{self.name(relation)} ({columns_ddl}) {_comment_clause(relation)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_ddl} AS {query}")

    def attach(self, relation: str, location: str, schema: StructType) -> None:
        """Point an external table at existing Parquet files, without copying them."""
        name = self.name(relation)
        location = files.qualify_path(self.spark, location)
        if not self.exists(relation):
            self._create_table(relation, location, schema)
        elif self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            # Dropping a managed table would delete files that this library does not own.
            raise ValueError(
                f"{name} is taken by a view or managed table; use another prefix"
            )
        elif self.read(relation).schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(location)}")
        else:
            self.spark.sql(f"DROP TABLE {name}")
            self._create_table(relation, location, schema)

    def create_if_absent(
        self, relation: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        if self.exists(relation):
            return
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        definition = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        files.make_folder(self.spark, f"{self._folder(relation)}/{_PARTITIONS_DIR}")
        files.write_text(
            self.spark, self._definition_file(relation), json.dumps(definition)
        )
        self._register_stored(relation)

    def replace(self, relation: str, df: DataFrame) -> DataFrame:
        """Atomically replace a table's contents and return the updated table."""
        self._write_snapshot(relation, df.write, df.schema)
        return self.read(relation)

    def replace_split(self, relation: str, df: DataFrame, key: str) -> str:
        """Replace a table with a snapshot partitioned by ``key`` and return the snapshot path."""
        snapshot = self._write_snapshot(
            relation, _partitioned_writer(df, key), df.schema
        )
        files.write_text(
            self.spark, f"{snapshot}/{_SPLIT_SCHEMA_FILE}", df.schema.json()
        )
        return snapshot

    def split(self, relation: str, key: str) -> int:
        """Ensure a table's files are partitioned by ``key`` and return the snapshot number.

        The data is rewritten once; later calls are no-ops until the table is next replaced. The
        schema is unchanged, and :meth:`overwrite_parts` can then overwrite individual partitions.
        """
        snapshot = self.current_snapshot(relation)
        if not snapshot or not files.exists(
            self.spark, f"{snapshot}/{_SPLIT_SCHEMA_FILE}"
        ):
            snapshot = self.replace_split(relation, self.read(relation), key)
        return _parse_snapshot_number(snapshot)

    def read_parts(self, relation: str, key: str) -> DataFrame:
        """Read a snapshot partitioned by ``key``, with partition pruning on that column."""
        snapshot = self.current_snapshot(relation)
        schema = self._schema_of(snapshot)
        df = self.spark.read.schema(schema.add("part", schema[key].dataType)).parquet(
            snapshot
        )
        return df.withColumn(key, F.col("part")).drop("part")

    def overwrite_parts(self, relation: str, df: DataFrame, key: str) -> None:
        """Overwrite only the snapshot partitions whose ``key`` values appear in ``df``."""
        self.split(relation, key)
        writer = _partitioned_writer(df, key).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.current_snapshot(relation), mode="overwrite")
        self.spark.catalog.refreshTable(self.name(relation))

    def upsert(
        self, relation: str, updates: DataFrame, key: str, keep: Column | None = None
    ) -> DataFrame:
        """Upsert rows by key into a summary table that is small enough to rewrite in full.

        If an update does not satisfy ``keep``, its key is deleted from the table instead.
        """
        upserts = updates if keep is None else updates.filter(keep)
        if not self.exists(relation):
            return self.replace(relation, upserts)
        changed_keys = updates.select(updates[key].alias("changed_key"))
        target = self.read(relation)
        unchanged = target.join(
            changed_keys,
            target[key].eqNullSafe(changed_keys["changed_key"]),
            "left_anti",
        )
        return self.replace(relation, unchanged.unionByName(upserts).hint("rebalance"))

    def overwrite_partitions(
        self, relation: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Idempotently overwrite only the partitions present in ``df``."""
        self.create_if_absent(relation, df.schema, partition_by)
        aligned_df = df.select(*self.read(relation).columns)
        aligned_df.write.insertInto(self.name(relation), overwrite=True)

    def append(self, relation: str, df: DataFrame) -> None:
        """Append rows to a table."""
        df.select(*self.read(relation).columns).write.insertInto(self.name(relation))

    def location(self, relation: str) -> str | None:
        """Return a table's storage location from the catalog, or None for a view."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(relation)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}.get("Location")

    def current_snapshot(self, relation: str) -> str | None:
        """Return the path of a table's latest committed snapshot, if there is one."""
        newest_first = reversed(self._snapshots(relation))
        return next(
            (s for s in newest_first if files.exists(self.spark, f"{s}/_SUCCESS")), None
        )

    def superseded_snapshots(self) -> list[str]:
        """List the snapshots older than each table's published one, for an operator to expire."""
        superseded = []
        for relation in filter(self.exists, self._stored_relations()):
            # Check the catalog: a job may have failed between writing a snapshot and publishing it.
            published = self.location(relation)
            if published in (snapshots := self._snapshots(relation)):
                superseded += snapshots[: snapshots.index(published)]
        return superseded

    def _stored_relations(self) -> list[str]:
        return [
            f"{layer}.{table}"
            for layer in LAYERS
            for table in files.list_folder(self.spark, f"{self.root}/{layer}")
        ]

    def _folder(self, relation: str) -> str:
        return f"{self.root}/{relation.replace('.', '/')}"

    def _snapshots(self, relation: str) -> list[str]:
        table_dir = self._folder(relation)
        names = files.list_folder(self.spark, table_dir)
        return [
            f"{table_dir}/{name}" for name in names if name.startswith(_SNAPSHOT_PREFIX)
        ]

    def _write_snapshot(
        self, relation: str, writer: DataFrameWriter, schema: StructType
    ) -> str:
        next_number = (
            max(map(_parse_snapshot_number, self._snapshots(relation)), default=0) + 1
        )
        snapshot = f"{self._folder(relation)}/{_SNAPSHOT_PREFIX}{next_number:08d}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(snapshot)
        self.attach(relation, snapshot, schema)
        self._retire_own_snapshots(relation, snapshot)
        return snapshot

    def _retire_own_snapshots(self, relation: str, latest_snapshot: str) -> None:
        """Expire old snapshots so a long job does not accumulate them. Other runs' are retained."""
        own_snapshots = self._own_snapshots[relation]
        own_snapshots.append(latest_snapshot)
        if len(own_snapshots) > _SNAPSHOT_RETENTION_COUNT:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, own_snapshots.pop(0)
            )
            fs.delete(hadoop_path, True)

    def _require_own_layer(self, layer: str) -> None:
        catalog = self.spark.catalog
        name = self.name(layer)
        if catalog.databaseExists(name):
            location = unquote(catalog.getDatabase(name).locationUri)
            if location != f"{self.root}/{layer}":
                raise ValueError(
                    f"the schema {name} belongs to {location}; use another prefix"
                )

    def _create_layer(self, relation: str) -> None:
        layer = relation.split(".")[0]
        if layer not in LAYERS:
            raise ValueError(
                f"{relation} must be in one of the layers {', '.join(LAYERS)}"
            )
        location = sql_literal(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name(layer)} LOCATION {location}"
        )

    def _create_table(
        self,
        relation: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._create_layer(relation)
        storage_clause = "OPTIONS (recursiveFileLookup 'true')"
        if partition_by:
            keys = ", ".join(partition_by)
            storage_clause = (
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({keys})"
            )
        columns_ddl = ", ".join(
            _column_ddl(relation, field) for field in schema.toNullable()
        )
        self.spark.sql(
            f"CREATE TABLE {self.name(relation)} ({columns_ddl}) USING parquet {storage_clause} "
            f"{_comment_clause(relation)} LOCATION {sql_literal(location)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name(relation))

    def _definition_file(self, relation: str) -> str:
        return f"{self._folder(relation)}/definition.json"

    def _register_stored(self, relation: str) -> None:
        if snapshot := self.current_snapshot(relation):
            self.attach(relation, snapshot, self._schema_of(snapshot))
        elif files.exists(self.spark, self._definition_file(relation)):
            definition = json.loads(
                files.read_text(self.spark, self._definition_file(relation))
            )
            schema = StructType.fromJson(definition["schema"])
            location = f"{self._folder(relation)}/{_PARTITIONS_DIR}"
            self._create_table(relation, location, schema, definition["partition_by"])

    def _schema_of(self, snapshot: str) -> StructType:
        if files.exists(self.spark, schema_path := f"{snapshot}/{_SPLIT_SCHEMA_FILE}"):
            return StructType.fromJson(
                json.loads(files.read_text(self.spark, schema_path))
            )
        return (
            self.spark.read.option("recursiveFileLookup", "true")
            .parquet(snapshot)
            .schema
        )


def _parse_snapshot_number(snapshot: str) -> int:
    return int(snapshot.rsplit("-", 1)[1])


def _partitioned_writer(df: DataFrame, key: str) -> DataFrameWriter:
    return df.withColumn("part", F.col(key)).write.partitionBy("part")


def _comment_clause(relation: str, column: str | None = None) -> str:
    description = RELATION_DESCRIPTIONS.get(relation)
    if description and column:
        description = COLUMN_DESCRIPTIONS.get(column)
    return f"COMMENT {sql_literal(description)}" if description else ""


def _column_ddl(relation: str, field: StructField) -> str:
    """Build a column's DDL (type, default, comment) without inheriting source column metadata."""
    name_and_type = f"{sql_name(field.name)} {field.dataType.simpleString()}"
    default = COLUMN_DEFAULTS.get((relation, field.name))
    return f"{name_and_type} {f'DEFAULT {default}' if default else ''} {_comment_clause(relation, field.name)}"
