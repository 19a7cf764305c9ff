from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from casklake.llm.piece_model import PieceModel
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use few shuffle partitions and Arrow batches small enough that groups span batch boundaries."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "61",
        },
    ):
        yield


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()
