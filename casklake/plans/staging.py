"""The staging area: a directory of Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casklake import schemas
from casklake.plans import cleansing
from casklake.sources import archive, feeds

TABLES = {
    "staging_sales": schemas.SALES,
    "staging_holidays": schemas.HOLIDAYS,
    "staging_weather": schemas.WEATHER,
    "weekly_sales": schemas.DELIVERIES,
    "sales_csv": schemas.ARCHIVED_LINES,
    "holiday_json": schemas.ARCHIVED_FILES,
    "weather_csv": schemas.ARCHIVED_FILES,
}


@dataclass(frozen=True)
class Staging:
    """Provides access to the typed but uncleansed source tables, the weekly feed and the archived raw files."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one of the :data:`TABLES` without cleansing it."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def sales(self) -> DataFrame:
        """Read and cleanse the staged sales lines."""
        return cleansing.cleanse_sales(self.table("staging_sales"))

    def holidays(self) -> DataFrame:
        """Read and cleanse the staged holiday records."""
        return cleansing.cleanse_holidays(self.table("staging_holidays"))

    def weather(self) -> DataFrame:
        """Read and cleanse the staged monthly temperatures."""
        return cleansing.cleanse_weather(self.table("staging_weather"))

    def sales_files(self) -> str:
        """Restore the archived sales files and return their directory."""
        return archive.restore_lines(self.table("sales_csv"))

    def holiday_files(self) -> str:
        """Restore the archived holiday calendars and return their directory."""
        return archive.restore_files(self.table("holiday_json"))

    def weather_files(self) -> str:
        """Restore the archived weather files and return their directory."""
        return archive.restore_files(self.table("weather_csv"))

    def load(self, sales_path: str, holidays_path: str, weather_path: str) -> None:
        """Load the three raw sources into staging. Existing staging tables are never overwritten."""
        feeds.read_sales(self.spark, sales_path).write.parquet(
            self.path("staging_sales")
        )
        feeds.read_holidays(self.spark, holidays_path).write.parquet(
            self.path("staging_holidays")
        )
        feeds.read_weather(self.spark, weather_path).write.parquet(
            self.path("staging_weather")
        )
