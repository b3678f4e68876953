"""A warehouse: a directory of tables and the catalog names that expose them to SQL users."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.parsing import string_literal
from stakebook.storage.files import qualify_path, create_scratch_dir
from stakebook.storage.tables import Partitioning, StoredTable
from stakebook.storage.targets import DEV, Area, Target

NUM_BUCKETS = 16


@dataclass(frozen=True)
class Warehouse:
    """The tables and views of one deployment target, stored under `root`.

    Spark's catalog has a single namespace level, so database and schema names are concatenated: the gold tables
    of 'prod' are in `gold_prod__analytics`. A `prefix` isolates a warehouse from others in the same catalog.
    Tables used for per-batch lookups are hash-partitioned into `buckets`; aim for a few gigabytes per bucket.
    """

    spark: SparkSession
    root: str
    target: Target = DEV
    prefix: str = ""
    buckets: int = NUM_BUCKETS

    @classmethod
    def sandbox(cls, spark: SparkSession, target: Target = DEV) -> Self:
        """Create an empty, isolated warehouse in a scratch directory that lasts until the application exits."""
        return cls(
            spark,
            create_scratch_dir(spark),
            target,
            prefix=f"sandbox_{uuid.uuid4().hex[:12]}",
        )

    def name(self, area: Area, model: str) -> str:
        """Return a model's qualified SQL name."""
        return f"{self._namespace(area)}.{model}"

    def path(self, area: Area, model: str) -> str:
        """Return the directory that holds a model's files."""
        return f"{self._folder(area)}/{model}"

    def table(
        self,
        area: Area,
        model: str,
        keys: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ) -> StoredTable:
        """Return a handle to a model's stored table, which may not exist yet."""
        return StoredTable(self.spark, self.path(area, model), keys, partitioning)

    def by_hash(self, key: Column | str) -> Partitioning:
        """Return a hash partitioning on `key`. Data written with a different bucket count is scanned in full."""
        return Partitioning(
            f"_bucket_of_{self.buckets}", F.pmod(F.xxhash64(key), F.lit(self.buckets))
        )

    def read(self, area: Area, model: str) -> DataFrame:
        """Read a published table or view from the catalog."""
        return self.spark.table(self.name(area, model))

    def publish_view(
        self, area: Area, model: str, query: str, comment: str = ""
    ) -> DataFrame:
        """Create or replace a catalog view. No data is materialized."""
        name = self.name(area, model)
        if self._published_as(area, model) == "EXTERNAL":
            # Dropping an external table removes its catalog entry but keeps its files.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {string_literal(comment)} AS {query}"
        )
        return self.read(area, model)

    def publish_table(
        self, area: Area, model: str, df: DataFrame, label: str = "", comment: str = ""
    ) -> DataFrame:
        """Overwrite the table with `df`, then point its catalog entry at the new files once the write completes."""
        written = self.table(area, model).replace(df, label)
        return self.link_table(area, model, written.path, df.dtypes, comment)

    def publish_stored(
        self,
        area: Area,
        model: str,
        table: StoredTable,
        comment: str = "",
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Publish the current snapshot of an appended or upserted table as a view, without copying data."""
        columns = [column for column in table.schema().names if column not in without]
        return self.publish_view(area, model, table.sql(columns), comment)

    def link_table(
        self,
        area: Area,
        model: str,
        path: str,
        dtypes: Sequence[tuple[str, str]],
        comment: str = "",
    ) -> DataFrame:
        """Register existing Parquet files as an external table with the given column names and types."""
        name = self.name(area, model)
        location = string_literal(qualify_path(self.spark, path))
        table_type = self._published_as(area, model)
        if table_type == "EXTERNAL" and self.spark.table(name).dtypes == list(dtypes):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            self.spark.sql(f"COMMENT ON TABLE {name} IS {string_literal(comment)}")
            return self.read(area, model)
        if table_type:
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
        schema_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in dtypes
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION {location} COMMENT {string_literal(comment)}"
        )
        return self.read(area, model)

    def _published_as(self, area: Area, model: str) -> str | None:
        """Return a model's catalog table type: 'EXTERNAL', 'VIEW' or None. Creates its namespace if missing."""
        self._create_namespace(area)
        name = self.name(area, model)
        table_type = (
            self.spark.catalog.getTable(name).tableType
            if self.spark.catalog.tableExists(name)
            else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(f"{name} exists and was not published by this warehouse")
        return table_type

    def _address(self, area: Area) -> list[str]:
        names = self.target.database_name(area), self.target.schema_name(area)
        return [re.sub(r"\W", "_", name, flags=re.ASCII).lower() for name in names]

    def _namespace(self, area: Area) -> str:
        return "__".join(filter(None, [self.prefix, *self._address(area)]))

    def _folder(self, area: Area) -> str:
        return "/".join([self.root, *self._address(area)])

    def _create_namespace(self, area: Area) -> None:
        namespace = self._namespace(area)
        if not self.spark.catalog.databaseExists(namespace):
            location = string_literal(qualify_path(self.spark, self._folder(area)))
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
            )
