"""A warehouse: one catalog database plus its folders, in the shared root."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postflow.config import new_run_dir
from postflow.operators.dimensions import each_copy, in_pieces
from postflow.schemas import HOUR_KEY
from postflow.sources.catalog import append_into, create_database, create_partitioned_table


class Warehouse:
    """Tables of one deployment: dimensions, landing, facts and job state."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root
        self.database = database
        self.earlier: dict[str, DataFrame] = {}

    @classmethod
    def create(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse below the session's shared root."""
        root = new_run_dir(spark, label)
        database = f"postflow_{uuid.uuid4().hex[:10]}"
        create_database(spark, database, f"{root}/catalog")
        return cls(spark, root, database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure_table(self, name: str, schema: StructType, partition_by: list[str] = HOUR_KEY) -> str:
        """Create the partitioned table if absent; returns its qualified name.

        The catalog owns the table's files, so dropping a partition removes them.
        """
        create_partitioned_table(self.spark, self.table(name), schema, partition_by=partition_by)
        return self.table(name)

    def import_rows(self, df: DataFrame, name: str, schema: StructType) -> str:
        """Create table ``name`` and append ``df`` to it, unchanged."""
        qualified = self.ensure_table(name, schema)
        append_into(df, qualified)
        return qualified

    def adopt_rows(self, df: DataFrame, name: str, schema: StructType) -> str:
        """Create table ``name`` for new rows and leave ``df``, which an earlier system stored, where it is.

        :meth:`read` returns both.  For tables that only grow, this saves copying
        what is there.
        """
        self.earlier[name] = df.select(*schema.fieldNames())
        return self.ensure_table(name, schema)

    def read(self, name: str, counted: bool = False) -> DataFrame:
        """All rows of table ``name``.

        If it stores equal rows once, with their number in ``copies``, each of them is
        listed, unless they are to stay ``counted``.
        """
        rows = self.spark.read.table(self.table(name))
        if name in self.earlier:
            rows = self.earlier[name].unionByName(rows, allowMissingColumns=True)
        return rows if counted or "copies" not in rows.columns else each_copy(in_pieces(rows))
