"""Layers as databases of the session's catalog, every table read by its name.

``bronze.orders`` or ``gold.monthly_trends`` are external tables: the catalog
holds a name and a folder under the store's root.  A rewrite goes to a fresh
folder first and then moves the name there, so a table can be replaced by a
query that reads it, and readers see the old rows or the new ones.  No files are
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


class NamedTables:
    """The tables of a batch deployment under their names, in any file format Spark can write.

    Takes the place of a :class:`~shoplake.sources.tables.TableStore` in the jobs of
    :mod:`shoplake.plans.jobs`.  A name that points outside ``root``, as after an
    earlier deployment, counts as absent and is moved here by the first write; a
    managed table of that name is an error.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    @staticmethod
    def name(layer: str, table: str) -> str:
        return f"{layer}.{table}"

    def _described(self, layer: str, table: str) -> dict[str, str] | None:
        """What the catalog says of a table; None if there is none of that name."""
        if not self.spark.catalog.tableExists(self.name(layer, table)):
            return None
        described = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()}
        if described.get("Type") != "EXTERNAL":
            raise ValueError(f"{self.name(layer, table)} is a managed table or a view and won't be replaced")
        return described

    def exists(self, layer: str, table: str) -> bool:
        described = self._described(layer, table)
        return described is not None and f"{self.root.removeprefix('file:')}/" in described["Location"]

    def read(self, layer: str, table: str) -> DataFrame:
        if not self.exists(layer, table):
            raise FileNotFoundError(self.name(layer, table))
        return self.spark.table(self.name(layer, table))

    read_appended = read

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        if self.exists(layer, table):
            df.select(*self.read(layer, table).columns).write.format(self.file_format).mode("append").save(self._described(layer, table)["Location"])
            self.spark.catalog.refreshTable(self.name(layer, table))
        else:
            self.overwrite(layer, table, df)

    def overwrite(self, layer: str, table: str, df: DataFrame) -> None:
        """Store ``df`` in a fresh folder, then let the table's name stand for it."""
        name, folder = self.name(layer, table), f"{self.root}/{layer}/{table}/{uuid.uuid4().hex[:12]}"
        df.write.format(self.file_format).save(folder)
        described = self._described(layer, table)
        if described is not None:
            columns = [[(f.name, f.dataType) for f in rows.schema] for rows in (self.spark.table(name), df)]
            if columns[0] == columns[1] and described["Provider"].lower() == self.file_format.lower():
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(name)
                return
            # An external table: only its name goes.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, folder, source=self.file_format, schema=df.schema)

    write_version = overwrite
