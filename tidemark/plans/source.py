"""Table sources for reports: materialized warehouse tables, or tables derived from a data directory's raw data."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.names import DIMENSION, FACT, SEASON_BOUNDS, TABLE_NAME_MAP
from tidemark.plans.dimension import read_sites, read_sites_with_geography
from tidemark.plans.fact import read_fact
from tidemark.plans.marts import MART_BUILDERS
from tidemark.plans.seasons import build_season_bounds, read_weekly_counts
from tidemark.sources.tables import read_table, table_path
from tidemark.warehouse import Warehouse


class FolderSource:
    """Derives every table from a data directory's raw tables, performing only the joins it requires."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def as_stored(self, name: str) -> DataFrame:
        """Like ``table``, but use the schema stored in the files instead of the declared schema."""
        return self.spark.read.parquet(table_path(self.data_dir, name))

    def fact(self) -> DataFrame:
        return read_fact(self.spark, self.data_dir)

    def sites(self) -> DataFrame:
        """Return the site dimension, possibly without its geography and quality class columns."""
        return read_sites(self.spark, self.data_dir)

    def placed_sites(self) -> DataFrame:
        """Return the site dimension with geography, possibly without its quality class columns."""
        return read_sites_with_geography(self.spark, self.data_dir)

    def bounds(self, weekly_counts_df: DataFrame | None = None) -> DataFrame:
        """Return the season bounds. Pass precomputed weekly counts to avoid another scan of the samples."""
        return build_season_bounds(
            read_weekly_counts(self.spark, self.data_dir)
            if weekly_counts_df is None
            else weekly_counts_df
        )

    def mart(self, name: str) -> DataFrame:
        weekly_counts_df = read_weekly_counts(self.spark, self.data_dir)
        return MART_BUILDERS[name](
            weekly_counts_df, build_season_bounds(weekly_counts_df)
        )


class StoredSource(FolderSource):
    """Read-only source backed by warehouse tables. Only landed responses still come from the data directory."""

    def __init__(self, warehouse: Warehouse, data_dir: str | None = None):
        super().__init__(warehouse.spark, data_dir)
        self._read = warehouse.read

    def table(self, name: str) -> DataFrame:
        return self.as_stored(name) if name in TABLE_NAME_MAP else super().table(name)

    def as_stored(self, name: str) -> DataFrame:
        return self._read(TABLE_NAME_MAP[name])

    def fact(self) -> DataFrame:
        return self._read(FACT)

    def sites(self) -> DataFrame:
        return self._read(DIMENSION)

    def placed_sites(self) -> DataFrame:
        return self._read(DIMENSION)

    def bounds(self, weekly_counts_df: DataFrame | None = None) -> DataFrame:
        return self._read(SEASON_BOUNDS)

    def mart(self, name: str) -> DataFrame:
        return self._read(name)


def open_source(
    spark: SparkSession, data_dir: str, location: str | None
) -> FolderSource:
    return (
        StoredSource(Warehouse(spark, location), data_dir)
        if location
        else FolderSource(spark, data_dir)
    )
