"""Publishing results: session views and atomically replaced stored tables.

A stored table is never overwritten in place. Each publish writes a complete
new version folder and then repoints the catalog table at it with a single
metadata operation, so a reader sees either the old contents or the new ones,
never a mix, and a run stopped half-way leaves the previous version intact.
Old version folders are left for the operator's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a session view named ``name``."""
    df.createOrReplaceTempView(name)
    return df


def default_table_root(spark: SparkSession) -> str:
    """Where stored tables keep their version folders: under the warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/dockstat"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` and return the stored table.

    The rows are written to a fresh version folder first; only a complete write
    is made visible, by creating the table or switching its location.
    """
    root = (root or default_table_root(spark)).rstrip("/")
    path = f"{root}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format("parquet").save(path)
    q = _quote(name)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _partition_spec(col: str, value) -> str:
    if value is None:
        return f"`{col}` = NULL"
    return f"`{col}` = '{value}'"


def _partition_dir(col: str, value) -> str:
    return f"{col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def publish_partitions(spark: SparkSession, df: DataFrame, name: str, partition_col: str,
                       root: str | None = None) -> DataFrame:
    """Store ``df`` in table ``name`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` and leaving all others as they were.

    The new partitions are written to a fresh version folder; each stored
    partition is then pointed at its new folder with one catalog operation,
    so a reader sees a date either before or after its replacement, and no
    earlier files are removed. Readers filtering on the partition column read
    only the matching folders. Returns one row per partition written with the
    rows now stored there; NULL values get a partition of their own.
    """
    from pyspark.sql import functions as F

    root = (root or default_table_root(spark)).rstrip("/")
    path = f"{root}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format("parquet").partitionBy(partition_col).save(path)
    # One value per partition, read back so that ``df`` is computed only once.
    written = spark.read.schema(df.schema).parquet(path).select(F.col(partition_col).alias("_p")).distinct()
    values = [r[0] for r in written.collect()]
    q = _quote(name)
    if not table_exists(spark, name):
        data_cols = [f for f in df.schema.fields if f.name != partition_col]
        part = df.schema[partition_col]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_cols, part])
        spark.sql(
            f"CREATE TABLE {q} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) "
            f"LOCATION '{path}'"
        )
    existing = {
        r[0] for r in spark.sql(f"SHOW PARTITIONS {q}").collect()
    }
    new_specs = []
    for v in values:
        loc = f"{path}/{_partition_dir(partition_col, v)}"
        if _partition_dir(partition_col, v) in existing:
            spark.sql(f"ALTER TABLE {q} PARTITION ({_partition_spec(partition_col, v)}) "
                      f"SET LOCATION '{loc}'")
        else:
            new_specs.append(f"PARTITION ({_partition_spec(partition_col, v)}) LOCATION '{loc}'")
    if new_specs:
        spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS " + " ".join(new_specs))
    spark.catalog.refreshTable(name)
    stored = spark.table(name).join(written, F.col(partition_col).eqNullSafe(F.col("_p")), "left_semi")
    return stored.groupBy(partition_col).agg(F.count(F.lit(1)).alias("cells"))
