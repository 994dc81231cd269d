"""Read and write database tables over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

JDBC_URL_KEY = "spark.zoneflow.jdbc.url"
JDBC_DRIVER_KEY = "spark.zoneflow.jdbc.driver"
# Read credentials from environment variables to keep them out of the Spark config and process listings.
CREDENTIAL_ENV_VARS = {
    "user": "ZONEFLOW_JDBC_USER",
    "password": "ZONEFLOW_JDBC_PASSWORD",
}
INSERT_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3
STAGING_SUFFIX = "_staging"

# Default SQL for renaming a table within its schema, followed by dialect-specific overrides.
_DEFAULT_RENAME_SQL = "ALTER TABLE {old} RENAME TO {bare_new}"
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {old} TO {bare_new}",
    "derby": "RENAME TABLE {old} TO {bare_new}",
    "mariadb": "RENAME TABLE {old} TO {new}",
    "mysql": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{bare_new}'",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``.

    ``connections`` limits the number of tasks that access the database concurrently, regardless of cluster size.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(
        cls, url: str, properties: Mapping[str, str | None] | None = None
    ) -> Database:
        """Create an instance from a URL, environment credentials and ``properties``, omitting None values."""
        credentials = {
            key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
        }
        merged_properties = {**credentials, **(properties or {})}
        return cls(
            url,
            {
                key: value
                for key, value in merged_properties.items()
                if value is not None
            },
        )

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.zoneflow.jdbc.url``.

        A local session without that setting falls back to an in-memory Derby database for trial runs. It needs no
        server and is visible only to this process.
        """
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls.at(url, {"driver": spark.conf.get(JDBC_DRIVER_KEY, None)})
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {JDBC_URL_KEY} to a database that all executors can reach"
            )
        # Stop Derby from writing a log file to the working directory. Errors are still raised as exceptions.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:zoneflow;create=true")

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC source. Caller-supplied properties take precedence."""
        options = {
            "url": self.url,
            "numPartitions": str(self.connections),
            "batchsize": str(INSERT_BATCH_SIZE),
        }
        if self.url.startswith("jdbc:postgresql:"):
            options["reWriteBatchedInserts"] = "true"
        return {**options, **self.properties}

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Replace a table by writing ``df`` to ``<table_name>_staging`` and swapping it in.

        Readers see the old rows until the load completes, and a failed load leaves them unchanged. A task that is
        lost just after its commit is retried and inserts duplicates, so the row count is validated before the swap
        and the load is retried on a mismatch. ``df`` is evaluated more than once.
        """
        spark = df.sparkSession
        staging_table = table_name + STAGING_SUFFIX
        expected_count = df.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            self._overwrite(staging_table, df)
            (actual_count,) = self._load(
                spark, f"(SELECT COUNT(*) AS total FROM {staging_table}) counted"
            ).first()
            if actual_count == expected_count:
                return self._swap(spark, staging_table, table_name)
        raise RuntimeError(
            f"The database holds {actual_count} rows in {staging_table} instead of {expected_count}"
        )

    def read(self, spark: SparkSession, table_name: str, split_on: str) -> DataFrame:
        """Read a table, range-partitioned across parallel connections if ``split_on`` is an integer column."""
        unpartitioned_df = self._load(spark, table_name)
        if not isinstance(unpartitioned_df.schema[split_on].dataType, IntegralType):
            return unpartitioned_df
        bounds_query = f'(SELECT MIN("{split_on}") AS lo, MAX("{split_on}") AS hi FROM {table_name}) bounds'
        lower_bound, upper_bound = self._load(spark, bounds_query).first()
        if lower_bound is None:
            return unpartitioned_df
        return self._load(
            spark,
            table_name,
            partitionColumn=split_on,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )

    def _swap(self, spark: SparkSession, staging_table: str, target_table: str) -> None:
        """Drop the target and rename staging in one transaction. If DDL auto-commits, the target is briefly absent."""
        sql = spark._jvm.org.apache.spark.sql
        jdbc = sql.execution.datasources.jdbc
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        options = jdbc.JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap(
                {**self.options(), "dbtable": target_table}
            )
        )
        rename_sql = _RENAME_SQL_BY_DIALECT.get(
            self.url.split(":")[1].lower(), _DEFAULT_RENAME_SQL
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            drop_statements = (
                [dialect.dropTable(target_table)]
                if jdbc.JdbcUtils.tableExists(connection, options)
                else []
            )
            connection.setAutoCommit(False)
            try:
                for statement in [
                    *drop_statements,
                    rename_sql.format(
                        old=staging_table,
                        new=target_table,
                        bare_new=target_table.rpartition(".")[2],
                    ),
                ]:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _overwrite(self, table_name: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self.options(), dbtable=table_name).save(
            mode="overwrite"
        )

    def _load(self, spark: SparkSession, source: str, **options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**self.options(), dbtable=source, **options)
            .load()
        )
