"""Upsert rows into a relational table over JDBC."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcUpsertSink:
    """A sink that updates ``value`` in all rows matching ``key``, or inserts a row if none match.

    Executors load the batch, one row per key, into a staging table. The database then upserts it
    in a single idempotent transaction. The target table needs no primary key, but the database
    must compare strings exactly. Identifiers are interpolated into SQL unescaped, so they must
    come from configuration and never from data.
    """

    url: str = field(repr=False)
    table: str
    key: str
    value: str

    def write(self, rows: DataFrame, output: str, batch: int) -> None:
        table = self.table
        key = self.key
        value = self.value
        with self._staged(rows.select(key, value)) as staging:
            match_clause = f"FROM {staging} s WHERE s.{key} = {table}.{key}"
            update_sql = (
                f"UPDATE {table} SET {value} = (SELECT s.{value} {match_clause})"
                f" WHERE EXISTS (SELECT 1 {match_clause})"
            )
            insert_sql = (
                f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s"
                f" WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})"
            )
            execute(rows.sparkSession, self.url, update_sql, insert_sql)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        spark = rows.sparkSession
        staging = f"{self.table}_{uuid.uuid4().hex[:12]}"
        columns_ddl = (
            f"{self.key} VARCHAR(255) PRIMARY KEY, {self.value} DOUBLE PRECISION"
        )
        execute(spark, self.url, f"CREATE TABLE {staging} ({columns_ddl})")
        try:
            rows.write.jdbc(self.url, staging, "append")
            yield staging
        finally:
            execute(spark, self.url, f"DROP TABLE {staging}")


def execute(spark: SparkSession, url: str, *statements: str) -> None:
    """Execute SQL statements in a single database transaction."""
    connection = getattr(spark._jvm, "java.sql.DriverManager").getConnection(url)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
