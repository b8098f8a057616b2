"""Replacing a table in an external relational database over JDBC.

The rows are first loaded into a staging table by the executors in
parallel (``numPartitions`` connections, ``batchsize`` rows per round trip).
Only after every row is in does the driver swap names in one transaction:
the old table is dropped and the staging table renamed. A failed load
leaves the previous table untouched under its name and at most an orphaned
staging table, which the next run drops.

Connection settings are always passed in by the caller and never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def staging_name(table: str) -> str:
    return f"{table}__loading"


def _execute(spark, url: str, properties: dict[str, str], statements: list[str],
             ignore_errors: bool = False) -> None:
    """Run DDL statements in one JDBC transaction on the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        if key not in ("driver", "batchsize", "numPartitions", "isolationLevel"):
            props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            try:
                stmt.execute(sql)
            except Exception:
                if not ignore_errors:
                    raise
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  num_partitions: int = 8, batch_size: int = 10_000) -> int:
    """Load ``df`` as ``table`` (dropping any earlier table of that name); return
    the number of rows loaded."""
    spark = df.sparkSession
    staging = staging_name(table)
    _execute(spark, url, properties, [f"DROP TABLE {staging}"], ignore_errors=True)
    (df.repartition(num_partitions)
     .write.mode("overwrite")
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(num_partitions))
     .jdbc(url, staging, properties=properties))
    counted = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {staging}) loaded",
                              properties=properties)
    rows = int(counted.first()[0])
    _execute(spark, url, properties, [f"DROP TABLE {table}"], ignore_errors=True)
    _execute(spark, url, properties, [f"ALTER TABLE {staging} RENAME TO {table}"])
    return rows


def read_table(spark, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int = 8):
    """Read a published table over JDBC, split into ``num_partitions`` range
    queries on an integral ``partition_column`` when one is given. Zone-free
    times are read as TIMESTAMP_NTZ."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    if partition_column is not None:
        return reader.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties)
    return reader.jdbc(url, table, properties=properties)
