"""JDBC tables, used as publish targets and lookup sources.

The statements are standard SQL. Table swaps are atomic on databases with transactional DDL, such as PostgreSQL.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from zonesift.sources.scratch import materialize

# VARCHAR length of the key column. Some databases cannot index or compare unbounded text.
MAX_KEY_LENGTH = 1024


@dataclass(frozen=True)
class JdbcTable:
    """A database table indexed on the non-null string column ``key``.

    ``options`` are Spark JDBC options, such as credentials. ``connections`` caps the concurrent read or write tasks.
    Every load creates a new table, so ``readers`` are granted SELECT each time. All operations except ``read`` and
    ``count`` may require the database user to have permission to create tables.
    """

    spark: SparkSession
    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: str = "domain"
    readers: Sequence[str] = ()
    connections: int = 16
    batch_rows: int = 10_000

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        with self._connected() as connection:
            return self._jdbc("JdbcUtils").tableExists(connection, self._jdbc_options())

    def count(self) -> int:
        """Return the row count, computed in the database to avoid transferring rows."""
        return int(self._value(f"SELECT COUNT(*) FROM {self.table}"))

    def read(self) -> DataFrame:
        """Read the table with one connection per key range. Filters and column projections are pushed down."""
        return self._rows(self.table, self._key_ranges())

    def read_key(self, value: str) -> DataFrame:
        """Read the rows for a single key using an index lookup."""
        return self._rows(self.table).filter(col(self.key) == value)

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read the rows whose keys appear in ``df``.

        The keys are uploaded to a staging table and joined in the database, so only matching rows are transferred.
        """
        keys_df = (
            df.select(self.key).filter(length(self.key) <= MAX_KEY_LENGTH).distinct()
        )
        with self._passing_table(keys_df) as staging:
            key = self._quoted(self.key)
            subquery = f"(SELECT * FROM {self.table} WHERE {key} IN (SELECT {key} FROM {staging.table})) found_rows"
            return materialize(self._rows(subquery, staging._key_ranges()), "found")

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[Self]:
        """Load ``df`` into a staging table, which replaces this table if the block succeeds.

        Readers see the old data until a single transaction swaps the tables. Any failure leaves the old table intact.
        """
        with self._passing_table(df) as staging:
            yield staging
            grants = [
                f"GRANT SELECT ON {staging.table} TO {reader}"
                for reader in self.readers
            ]
            drop = [f"DROP TABLE {self.table}"] if self.exists() else []
            rename = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby:")
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._execute(
                *grants,
                *drop,
                rename.format(staging.table, self.table.rpartition(".")[2]),
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""
        with self.staged(df):
            pass

    @contextmanager
    def _passing_table(self, df: DataFrame) -> Iterator[Self]:
        """Load ``df`` into an indexed staging table in the same database schema. Drop it on exit unless renamed."""
        name = f"load_{uuid.uuid4().hex}"
        staging = replace(self, table="".join((*self.table.rpartition(".")[:2], name)))
        tuning = {"numPartitions": self.connections, "batchsize": self.batch_rows}
        options = {
            **tuning,
            "createTableColumnTypes": f"`{self.key}` VARCHAR({MAX_KEY_LENGTH})",
            **self.options,
        }
        try:
            df.write.format("jdbc").options(**options).options(
                url=self.url, dbtable=staging.table
            ).save()
            self._execute(
                f"CREATE INDEX {name}_key ON {staging.table} ({self._quoted(self.key)})"
            )
            yield staging
        finally:
            if staging.exists():
                self._execute(f"DROP TABLE {staging.table}")

    def _rows(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_rows),
            **self.options,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def _key_ranges(self) -> list[str] | None:
        """Return predicates that partition the table into even key ranges, using the database's own collation."""
        key = self._quoted(self.key)
        range_size = max(-(-self.count() // self.connections), self.batch_rows)
        boundaries = []
        tail_predicate = f"{key} IS NOT NULL"
        for _ in range(self.connections - 1):
            ordered_query = (
                f"SELECT {key} FROM {self.table} WHERE {tail_predicate} ORDER BY {key}"
            )
            boundary = self._value(
                f"{ordered_query} OFFSET {range_size - 1} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if boundary is None:
                break
            boundaries.append(self._dialect().compileValue(boundary))
            tail_predicate = f"{key} > {boundaries[-1]}"
        inner_predicates = (
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(boundaries)
        )
        return (
            [
                f"{key} <= {boundaries[0]} OR {key} IS NULL",
                *inner_predicates,
                tail_predicate,
            ]
            if boundaries
            else None
        )

    def _value(self, query: str):
        with self._connected() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getObject(1) if result.next() else None

    def _execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connected() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connected(self) -> closing[JavaObject]:
        """Open a connection on the driver, using the same connection factory as the executors."""
        return closing(
            self._dialect().createConnectionFactory(self._jdbc_options()).apply(-1)
        )

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _jdbc(self, name: str):
        return getattr(
            self.spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{name}"
        )

    def _jdbc_options(self) -> JavaObject:
        options = {**self.options, "url": self.url, "dbtable": self.table}
        return self._jdbc("JdbcOptionsInWrite")(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )
