"""Run streaming queries that write to tables.

Every streaming job takes the same options. ``out_dir`` holds its tables and checkpoint, so restarting with the
same directory resumes the job. Without ``interval_s``, the job processes all available data and returns; with
it, the job triggers at that interval until stopped. ``files_per_batch`` limits the size of a micro-batch, in
input files, or in commits if the feed is a table written by another job.
"""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tercet.operators.loading import split_by_hash
from tercet.sources.feeds import FeedStream, stream_table
from tercet.sources.tables import Table


class MicroBatch(NamedTuple):
    """The rows of one trigger, with an idempotency token that stays the same on replay after a restart."""

    rows: DataFrame
    token: str


class Stage(NamedTuple):
    """A streaming query that writes to ``target`` and stores its checkpoint in that table's directory.

    ``write`` is called for every micro-batch and must tolerate a replay of the latest one.
    """

    source: FeedStream
    write: Callable[[MicroBatch], object]
    target: Table


def run_stages(*stages: Stage, interval_s: float | None = None) -> None:
    """Run stages sequentially until each has caught up or, given an interval, concurrently until one terminates."""
    for concurrent_stages in (
        [stages] if interval_s is not None else [[stage] for stage in stages]
    ):
        with ExitStack() as stack:
            queries = []
            for stage in concurrent_stages:
                queries.append(_start(stage, interval_s))
                stack.callback(queries[-1].stop)
            while not any(query.awaitTermination(1) for query in queries):
                pass


def build_landing_stages(
    feed: FeedStream,
    path: str,
    num_splits: int,
    files_per_batch: int | None,
    *hash_cols: str,
) -> tuple[list[Stage], FeedStream]:
    """Return the stages that write a feed to a landing table (none if it is already a table) and that table's stream.

    Each micro-batch is split by hash into several commits, so the next stage can start before it is fully written.
    """
    if feed.table:
        return [], feed
    table = Table(feed.stream.sparkSession, path, feed.stream.schema)

    def write_batch(batch: MicroBatch) -> None:
        for index, split in enumerate(
            split_by_hash(batch.rows, num_splits, *hash_cols)
        ):
            table.append(split, f"{index} of {num_splits} for {batch.token}")

    return [Stage(feed, write_batch, table)], stream_table(
        table, feed.columns, files_per_batch
    )


def _start(stage: Stage, interval_s: float | None) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        stage.write(
            MicroBatch(stage.source.rows_of(batch_df), f"{query_id}/{batch_id}")
        )

    trigger = (
        {"availableNow": True}
        if interval_s is None
        else {"processingTime": f"{interval_s} seconds"}
    )
    writer = stage.source.stream.writeStream.foreachBatch(write_batch).trigger(
        **trigger
    )
    # Use a checkpoint per source type: a table may be loaded from files in one run and from commits in another.
    checkpoint = "_commits_checkpoint" if stage.source.table else "_checkpoint"
    return writer.option(
        "checkpointLocation", f"{stage.target.create().path}/{checkpoint}"
    ).start()
