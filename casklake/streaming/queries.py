"""Streaming jobs that replay a staging directory's archived data and write their tables to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casklake.plans import cleansing
from casklake.plans.staging import Staging
from casklake.sources import feeds
from casklake.sources.scratch import materialize, scratch_path
from casklake.streaming import views
from casklake.streaming.fact_load import FactLoad
from casklake.streaming.replay import FileStreamReplay


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales files into the fact table across query restarts and return the table."""
    staging = Staging(spark, data_dir)
    weather_df = materialize(
        cleansing.cleanse_weather(feeds.read_weather(spark, staging.weather_files()))
    )
    replay = FileStreamReplay(staging.table("sales_csv").select("line"), "text")
    fact_load = FactLoad(
        scratch_path(spark, "fact"), feeds.stream_sales(spark, replay.inbox), weather_df
    )
    replay.run(fact_load.start)
    return fact_load.read()


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly county totals from a stream with late, duplicate and corrected invoice lines."""
    return _replay_deliveries(views.WeeklyTotals, Staging(spark, data_dir))


def stream_current_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one current row per store from the stream of deliveries."""
    return _replay_deliveries(views.CurrentStores, Staging(spark, data_dir))


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming deliveries for duplicate records, missing keys and late-arriving sales."""
    return _replay_deliveries(views.DeliveryMonitor, Staging(spark, data_dir))


def _replay_deliveries(
    view_cls: type[views.DeliveryView], staging: Staging
) -> DataFrame:
    view = view_cls(staging.spark, scratch_path(staging.spark, "view"))
    replay = FileStreamReplay(
        staging.table("weekly_sales").select(*view.columns), "parquet"
    )
    deliveries_df = feeds.stream_deliveries(staging.spark, replay.inbox)
    replay.run(lambda: view.start(deliveries_df))
    return view.read()
