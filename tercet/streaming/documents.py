"""Streaming ingestion of API responses and documents. Batch jobs share these tables, so either can resume the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.operators.documents import with_parsed_json
from tercet.operators.frames import cached, run_concurrently
from tercet.operators.loading import insert_if_absent, upsert
from tercet.plans.documents.imports import get_or_create_position_tables
from tercet.plans.documents.polling import ORIGIN_COLUMNS, Collection, with_message
from tercet.plans.documents.positions import get_first_valid_positions, flatten
from tercet.sources.feeds import FeedStream, get_feed_columns, stream_table, stream_feed
from tercet.sources.workspace import resolve_output_folder
from tercet.streaming.runner import MicroBatch, Stage, build_landing_stages, run_stages


def stream_poll_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append documents from incoming API responses to a collection and return its polled documents.

    Failed requests and invalid response bodies are recorded without stopping the stream. Document ids are stable
    across restarts and micro-batch boundaries, and responses that were already ingested are skipped.
    """
    collection = Collection(spark, resolve_output_folder(spark, out_dir))
    responses = stream_feed(spark, data_dir, "api_responses", files_per_batch)
    run_stages(_build_ingest_stage(responses, collection), interval_s=interval_s)
    return with_message(collection.polled().select(*ORIGIN_COLUMNS, "doc_id", "doc"))


def stream_position_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flatten each micro-batch of documents, upsert it into the position table, and return the table.

    The table's seed rows are never updated. Every other id keeps its earliest valid document by ``ingest_seq``,
    even if that document arrives out of order, which is the only case where an existing data file is rewritten.
    """
    documents = stream_feed(spark, data_dir, "position_docs", files_per_batch)
    load_stage = _build_load_stage(
        documents, data_dir, resolve_output_folder(spark, out_dir)
    )
    run_stages(load_stage, interval_s=interval_s)
    return load_stage.target.read().drop("ingest_seq")


def stream_api_to_position_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_s: float | None = None,
    files_per_batch: int | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Land API responses and update the collection and the position table, each streaming from its upstream table.

    Both are seeded from their feeds. Returns the position table with lineage columns: polled rows identify their
    source response, and all other rows report their id as ``prior_id``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    feed = stream_feed(spark, data_dir, "api_responses", files_per_batch)
    landing_stages, responses = build_landing_stages(
        feed, f"{out_dir}/api_responses", deliveries, files_per_batch, "request_id"
    )
    collection = Collection(spark, out_dir, data_dir)
    ingest_stage = _build_ingest_stage(responses, collection)
    load_stage = _build_load_stage(
        stream_table(
            ingest_stage.target, get_feed_columns("position_docs"), files_per_batch
        ),
        data_dir,
        out_dir,
    )
    run_stages(*landing_stages, ingest_stage, load_stage, interval_s=interval_s)
    positions_df = load_stage.target.read().join(
        collection.polled().selectExpr("doc_id AS id", *ORIGIN_COLUMNS), "id", "left"
    )
    prior_id = F.when(F.isnull("request_id"), F.col("id")).alias("prior_id")
    return positions_df.select(
        prior_id, *ORIGIN_COLUMNS, *get_feed_columns("position_rows")
    )


def _build_ingest_stage(responses: FeedStream, collection: Collection) -> Stage:
    return Stage(
        responses, lambda batch: collection.append(batch.rows), collection.create()
    )


def _build_load_stage(documents: FeedStream, data_dir: str, out_dir: str) -> Stage:
    spark = documents.stream.sparkSession
    position_table, quarantine_table = get_or_create_position_tables(
        spark, data_dir, f"{out_dir}/position_rows"
    )

    def load_batch(batch: MicroBatch) -> None:
        with cached(flatten(with_parsed_json(batch.rows, "doc"))) as flattened_df:
            rejected_df = flattened_df.filter("reject_reason IS NOT NULL").distinct()
            run_concurrently(
                spark,
                lambda: upsert(
                    position_table,
                    get_first_valid_positions(flattened_df),
                    ["id"],
                    "offered.ingest_seq < stored.ingest_seq",
                ),
                lambda: insert_if_absent(quarantine_table, rejected_df, ["ingest_seq"]),
            )

    return Stage(documents, load_batch, position_table)
