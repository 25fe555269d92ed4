"""JDBC writes to a downstream SQL database through a staging table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from instep.functions.names import quoted

STAGE_PREFIX = "STG_"
STAGE_ATTEMPTS = 3

# Databases cannot compare the unbounded text type that Spark would choose for a key column.
TEXT_KEY_TYPE = "VARCHAR(2000)"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties`` holds connection properties, such as ``user``.

    Executors load the staging table using at most ``connections`` connections. The staged rows
    are then applied to the target in one transaction, so readers never see a partial load. The
    target table is created if it does not exist.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        return self._query(self._quoted(table))

    def has_table(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getTables(None, None, table, None)
            return any(
                result_set.getString("TABLE_NAME") == table
                for _ in iter(result_set.next, False)
            )

    def replace(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Overwrite all rows in the table with ``df``."""
        self._apply(table, df, keys, "1 = 1")

    def replace_day(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        day_column: str,
        day: date | None,
    ) -> None:
        """Overwrite the rows for one date with ``df``."""
        day_predicate = f"= {{d '{day.isoformat()}'}}" if day else "IS NULL"
        self._apply(table, df, keys, f"{self._quoted(day_column)} {day_predicate}")

    def merge(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into the table on ``keys``. Key values must not be null."""
        target = self._quoted(table)
        staging_table = self._quoted(STAGE_PREFIX + table)
        join_condition = " AND ".join(
            f"s.{key} = {target}.{key}" for key in map(self._quoted, keys)
        )
        self._apply(
            table,
            df,
            keys,
            f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})",
        )

    def _apply(
        self, table: str, df: DataFrame, keys: Sequence[str], delete_condition: str
    ) -> None:
        target = self._quoted(table)
        staging_table = self._quoted(STAGE_PREFIX + table)
        self._fill_stage(staging_table, df, keys)
        self._write(target, df.limit(0), keys, "ignore")
        columns = ", ".join(map(self._quoted, df.columns))
        self._transact(
            f"DELETE FROM {target} WHERE {delete_condition}",
            f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging_table}",
        )

    def _fill_stage(
        self, staging_table: str, df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Load the staging table, retrying on a row count mismatch.

        If an executor is lost just after a task commits, the task reruns and inserts duplicates.
        """
        expected_count = df.count()
        for _ in range(STAGE_ATTEMPTS):
            self._write(staging_table, df, keys, "overwrite")
            [staged_count] = self._query(
                f"(SELECT COUNT(*) AS n FROM {staging_table}) counted"
            ).first()
            if staged_count == expected_count:
                return
        raise RuntimeError(
            f"{staging_table} holds {staged_count} rows instead of {expected_count}"
        )

    def _write(self, table: str, df: DataFrame, keys: Sequence[str], mode: str) -> None:
        options = {**self.properties, "numPartitions": str(self.connections)}
        if string_keys := [
            key for key in keys if isinstance(df.schema[key].dataType, StringType)
        ]:
            column_types = (f"{quoted(key)} {TEXT_KEY_TYPE}" for key in string_keys)
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(self.url, table, mode, options)

    def _query(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, properties=dict(self.properties)
        )

    def _quoted(self, name: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(name)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _transact(self, *statements: str) -> None:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
