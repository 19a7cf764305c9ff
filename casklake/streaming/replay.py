"""Replay an archived feed through a file source directory to rebuild a streaming table.

Rows are replayed unchanged over several rounds, and the query is stopped and restarted between rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casklake.sources.location import Location
from casklake.sources.scratch import scratch_path

NUM_ROUNDS = 3


class FileStreamReplay:
    """Stages a DataFrame as files in scratch storage and moves them into :attr:`inbox` one round at a time."""

    def __init__(self, df: DataFrame, file_format: str, num_rounds: int = NUM_ROUNDS):
        replay_dir = Location(df.sparkSession, scratch_path(df.sparkSession, "replay"))
        self._waiting = replay_dir / "waiting"
        self._inbox = replay_dir / "inbox"
        self._inbox.create_temporary_folder()
        rounds_df = df.withColumn(
            "wave", F.pmod(F.monotonically_increasing_id(), num_rounds)
        )
        rounds_df.write.partitionBy("wave").format(file_format).save(str(self._waiting))

    @property
    def inbox(self) -> str:
        return str(self._inbox)

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Move each round's files into the inbox and run the query to completion. An empty feed still runs it once."""
        for round_index, round_dir in enumerate(
            self._waiting.matching("wave=*") or [None]
        ):
            if round_dir:
                (self._waiting / round_dir).rename_to(
                    self._inbox / f"arrival-{round_index}"
                )
            start_query().awaitTermination()
