"""Readings in a relational database: atomic overwrite, parallel range scans.

The caller supplies the JDBC URL, the connection properties and the SQL
dialect's rename statement.  The rows are written to a staging table
first; only after that write has fully succeeded is the staging table
renamed over the target in one transaction, so a failed write never
leaves a partly written table under the target name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Text columns stored as VARCHAR so equality filters and Unicode work across drivers.
TEXT_COLUMN_TYPES = {"city": "VARCHAR(200)", "quality": "VARCHAR(50)"}


def column_types(df: DataFrame) -> str:
    """The fixed types of those text columns that ``df`` has (Spark rejects types of absent columns)."""
    return ", ".join(f"{name} {kind}" for name, kind in TEXT_COLUMN_TYPES.items() if name in df.columns)


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run DDL statements in one transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def overwrite_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    rename_sql: str = "RENAME TABLE {src} TO {dst}",
    drop_sql: str = "DROP TABLE {dst}",
    target_exists: bool = True,
) -> None:
    """Replace ``table`` with the rows of ``df``: write a staging table, then swap it in."""
    staging = f"{table}_staging"
    types = column_types(df)
    writer = df.write.option("createTableColumnTypes", types) if types else df.write
    (
        writer.mode("overwrite")
        .option("batchsize", 10000)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=properties)
    )
    statements = [drop_sql.format(dst=table)] if target_exists else []
    statements.append(rename_sql.format(src=staging, dst=table))
    _execute(df.sparkSession, url, properties, statements)


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
) -> DataFrame:
    """Read a table in ``partitions`` parallel ranges of a numeric (or date) column."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties,
    )
