"""Keyed upserts into a relational table through a Python DB-API driver, and parallel reads.

Spark's JDBC writer can only insert, so upserts go through the database's own driver:
``mapInPandas`` hands each task Arrow batches of rows, the task opens one connection and
sends ``INSERT ... ON CONFLICT (key) DO UPDATE`` statements with ``batch_size`` rows per
``executemany`` call.  Values are always bound as parameters; table and column names are
validated identifiers.  The stored ordering columns make an update win only when its record
is newer, so replaying a batch, or an older one, leaves the table as it is.

``connect`` is any picklable callable that returns a DB-API connection, for example
``functools.partial(psycopg2.connect, dsn)`` for PostgreSQL or CockroachDB, or
:class:`SqliteConnector` for a file database.  Connection options (and credentials) stay
inside it and are never logged.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keelson.session import ship_package

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quote(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f'"{name}"'


@dataclass(frozen=True)
class SqliteConnector:
    """Opens a SQLite file database (waiting up to ``timeout`` seconds for locks)."""

    path: str
    timeout: float = 60.0

    def __call__(self):
        return sqlite3.connect(self.path, timeout=self.timeout)


@dataclass(frozen=True)
class UpsertTable:
    """Where and how to upsert: table, primary-key columns, value and ordering columns."""

    table: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    order: tuple[str, ...] = ()
    paramstyle: str = "qmark"          # "qmark" (?) or "format" (%s)

    def columns(self) -> list[str]:
        return [*self.keys, *self.values, *self.order]

    def statement(self) -> str:
        cols = self.columns()
        mark = "?" if self.paramstyle == "qmark" else "%s"
        t = _quote(self.table)
        sets = ", ".join(f"{_quote(c)} = excluded.{_quote(c)}" for c in [*self.values, *self.order])
        sql = (f"INSERT INTO {t} ({', '.join(_quote(c) for c in cols)}) "
               f"VALUES ({', '.join(mark for _ in cols)}) "
               f"ON CONFLICT ({', '.join(_quote(k) for k in self.keys)}) DO UPDATE SET {sets}")
        if self.order:
            new = ", ".join(f"excluded.{_quote(c)}" for c in self.order)
            old = ", ".join(f"{t}.{_quote(c)}" for c in self.order)
            first = _quote(self.order[0])
            sql += f" WHERE {t}.{first} IS NULL OR ({new}) > ({old})"
        return sql

    def create_statement(self, types: dict[str, str]) -> str:
        cols = ", ".join(f"{_quote(c)} {types[c]}" for c in self.columns())
        keys = ", ".join(_quote(k) for k in self.keys)
        return f"CREATE TABLE IF NOT EXISTS {_quote(self.table)} ({cols}, PRIMARY KEY ({keys}))"


def create_table(connect: Callable, spec: UpsertTable, types: dict[str, str]) -> None:
    """Create the target table with its primary key when it does not exist."""
    conn = connect()
    try:
        conn.cursor().execute(spec.create_statement(types))
        conn.commit()
    finally:
        conn.close()


def _to_python(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def upsert(df: DataFrame, connect: Callable, spec: UpsertTable, batch_size: int = 100,
           partitions: int | None = None) -> DataFrame:
    """Upsert ``df`` (one row per key) and return per-task ``(rows, statements)`` counts.

    Rows are hash-partitioned by key first, so two tasks never write the same key.  The
    returned frame is lazy; count or collect it to run the writes.
    """
    ship_package(df.sparkSession)
    cols = spec.columns()
    statement = spec.statement()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    rows = df.select(*cols).repartition(n, *spec.keys)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conn = connect()
        written = calls = 0
        try:
            cur = conn.cursor()
            for pdf in batches:
                values = [tuple(_to_python(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
                for i in range(0, len(values), batch_size):
                    cur.executemany(statement, values[i:i + batch_size])
                    calls += 1
                written += len(values)
            conn.commit()
        finally:
            conn.close()
        yield pd.DataFrame({"rows": [written], "statements": [calls]})

    return rows.mapInPandas(write, "rows long, statements long")


def read_table_parallel(spark: SparkSession, connect: Callable, table: str, schema: str,
                        split_column: str, partitions: int = 8) -> DataFrame:
    """Read a table with ``partitions`` tasks, each taking ``split_column mod partitions = i``."""
    ship_package(spark)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    sql = (f"SELECT {', '.join(_quote(c) for c in cols)} FROM {_quote(table)} "
           f"WHERE (({_quote(split_column)} % {int(partitions)}) + {int(partitions)}) % {int(partitions)} = ?")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conn = connect()
        try:
            for pdf in batches:
                for part in pdf["id"]:
                    cur = conn.cursor()
                    cur.execute(sql, (int(part),))
                    yield pd.DataFrame(cur.fetchall(), columns=cols)
        finally:
            conn.close()

    return spark.range(partitions).repartition(partitions).mapInPandas(read, schema)
