"""Input tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dockstat.schemas import INPUT_SCHEMAS
from dockstat.session import prefer_hash_joins


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The declared schema is binding: a column of another type fails the
    read rather than silently turning into nulls. Only the columns a query uses
    are read, and its filters are pushed into the Parquet scan by Catalyst.
    """
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def project_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}`` or a list of names."""
    from pyspark.sql import functions as F

    if isinstance(mapping, dict):
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


@dataclass
class InputTables:
    """Lazily loaded input tables of one folder, each read at most once per plan."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        prefer_hash_joins(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def operations(self) -> DataFrame:
        return self["inbound_operations"]

    @property
    def facilities(self) -> DataFrame:
        return self["facilities"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def facility_states(self) -> DataFrame:
        return self["facility_states"]

    @property
    def category_weights(self) -> DataFrame:
        return self["category_weights"]

    @property
    def offset_rules(self) -> DataFrame:
        return self["offset_rules"]

    @property
    def site_capacities(self) -> DataFrame:
        return self["site_capacities"]

    @property
    def file_lines(self) -> DataFrame:
        return self["operation_file_lines"]
