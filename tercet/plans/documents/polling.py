"""Poll a JSON API, land the raw responses, and ingest them into the document collection."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.functions.json_text import members
from tercet.functions.times import to_utc_date
from tercet.functions.variants import as_array, as_string, field, is_object
from tercet.operators.batching import assign_batches
from tercet.operators.documents import with_parsed_json
from tercet.operators.frames import (
    cached,
    with_column_no_pushdown,
    run_concurrently,
    union_all,
)
from tercet.operators.joins import skew_safe_join
from tercet.operators.loading import (
    null_safe_anti_join,
    insert_if_absent,
    read_merge_candidates,
)
from tercet.operators.ordering import with_global_row_number
from tercet.plans.documents.imports import REJECTS_SCHEMA, import_documents
from tercet.plans.documents.positions import MESSAGE
from tercet.sources.feeds import SCHEMAS, get_feed_columns, has_feed, read_feed
from tercet.sources.http import (
    TIMEOUT_S,
    Transport,
    fetch_all,
    http_get,
    build_requests,
)
from tercet.sources.tables import Table, publish
from tercet.sources.workspace import checkpoint, resolve_output_folder

# Lineage of a polled document: its source response and 1-based index within it. Null for other documents.
ORIGIN_COLUMNS = ("request_id", "item_no")
ORIGIN_SCHEMA = "request_id bigint, item_no int"
# The batch that a buffered document was flushed in. Null for other documents.
FLUSH_COLUMNS = ("poll_run_id", "batch_no", "flush_request_id")
COLLECTION_SCHEMA = f"{ORIGIN_SCHEMA}, {', '.join(f'{name} bigint' for name in FLUSH_COLUMNS)}, {SCHEMAS['position_docs']}"
FAILURES_SCHEMA = f"{SCHEMAS['api_responses']}, outcome string"

REQUESTS_PER_DELIVERY = 10_000
# Each request batch has about a second of startup and commit overhead, so batches grow until they take this long.
TARGET_BATCH_DURATION_S = 30
# Caps the work lost to an interruption if a fast service suddenly slows down.
MAX_REQUESTS_PER_BATCH = 320_000


class Collection:
    """The document collection in ``out_dir``, with a rejects table for failed requests and invalid response bodies.

    A new collection is seeded from the ``position_docs`` feed in ``data_dir``, if it exists.
    """

    def __init__(self, spark: SparkSession, out_dir: str, data_dir: str | None = None):
        self._table = Table(spark, f"{out_dir}/position_docs", COLLECTION_SCHEMA)
        self._failures = Table(
            spark, f"{out_dir}/api_responses_rejects", FAILURES_SCHEMA
        )
        self._start = self._table.read()
        if (
            data_dir
            and not self._table.exists()
            and has_feed(spark, data_dir, "position_docs")
        ):
            self._start = union_all(
                [self._start, read_feed(spark, data_dir, "position_docs")]
            )
        unpolled_seq = F.when(F.isnull("request_id"), F.col("ingest_seq"))
        max_seqs = self._start.agg(F.max("ingest_seq"), F.max(unpolled_seq)).first()
        self._last_seq, self._last_unpolled_seq = (seq or 0 for seq in max_seqs)

    def create(self) -> Table:
        """Return the collection table, creating it if it doesn't exist."""
        return self._table.create(self._start)

    def polled(self) -> DataFrame:
        """Return the stored documents that were ingested from API responses."""
        return self._table.read().filter("request_id IS NOT NULL")

    def append(self, responses: DataFrame, batch_size: int | None = None) -> DataFrame:
        """Append the ``new_documents``, record any new failures, and return the documents as written."""
        with cached(with_outcome(responses)) as classified_responses:
            documents = self.new_documents(classified_responses, batch_size)
            appended_docs, _ = run_concurrently(
                self._table.spark,
                lambda: self.create().append(documents),
                lambda: insert_if_absent(
                    self._failures,
                    filter_failed_responses(classified_responses).distinct(),
                    ["request_id"],
                ),
            )
        self._last_seq += appended_docs.count()
        return appended_docs

    def new_documents(
        self, classified_responses: DataFrame, batch_size: int | None = None
    ) -> DataFrame:
        """Build document rows for responses not yet ingested, continuing from the collection's last ``ingest_seq``.

        Rows are numbered in request order or, given a ``batch_size``, in flush order (see ``assign_flush_batches``).
        Ids are derived from a document's origin and the collection's seed data, so they are stable across reruns and
        don't collide with seeded ids. They increase with ``request_id``, so a load can look up a batch's ids by range.
        """
        ingested_requests = read_merge_candidates(
            self._table, classified_responses, ["request_id"]
        ).filter("item_no = 1")
        documents = explode_documents(
            null_safe_anti_join(classified_responses, ingested_requests, ["request_id"])
        ).distinct()
        order_by = ORIGIN_COLUMNS
        if batch_size is not None:
            documents = documents.join(
                assign_flush_batches(classified_responses, batch_size), "request_id"
            )
            order_by = ("flush_request_id", *ORIGIN_COLUMNS)
        digest = F.md5(
            F.concat_ws(":", F.lit(self._last_unpolled_seq), *ORIGIN_COLUMNS)
        )
        doc_id = F.concat(
            F.format_string("%016x", "request_id"), F.left(digest, F.lit(16))
        )
        return with_global_row_number(
            documents, order_by, "ingest_seq", start=self._last_seq + 1
        ).withColumn("doc_id", doc_id)


def api_fetch_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    urls: Sequence[str] = (),
    repeat: int = 1,
    timeout_s: float = TIMEOUT_S,
    requests_per_delivery: int | None = None,
) -> DataFrame:
    """Fetch each URL and write its response or failure to the landing table once, continuing past failed requests.

    Requests come from the ``api_responses`` feed, and a rerun sends only those that haven't landed. If ``urls``
    is given, a new poll run requests each URL ``repeat`` times instead. Returns the result of each request;
    the landing table also records the request timestamp and latency.
    """
    landing_table = get_landing_table(spark, resolve_output_folder(spark, out_dir))
    if urls:
        last_request_id = landing_table.read().agg(F.max("request_id")).first()[0] or 0
        requests = build_requests(
            spark, urls, repeat, first_request_id=last_request_id + 1
        )
    else:
        requests = read_feed(spark, data_dir, "api_responses").select(
            "request_id", "poll_run_id", "url"
        )
    responses = land_responses(
        requests, landing_table, http_get, timeout_s, requests_per_delivery
    )
    return responses.drop("requested_at", "elapsed_ms")


def get_landing_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the landing table for raw API responses."""
    return Table(spark, f"{out_dir}/api_responses", SCHEMAS["api_responses"])


def land_responses(
    requests: DataFrame,
    landing_table: Table,
    transport: Transport = http_get,
    timeout_s: float = TIMEOUT_S,
    requests_per_delivery: int | None = None,
) -> DataFrame:
    """Send the requests not yet in the landing table, append their results, and return the table.

    Responses are committed in batches, in ``request_id`` order, so an interruption loses at most one batch.
    The batch size adapts to throughput unless ``requests_per_delivery`` is set.
    """
    if requests_per_delivery is not None and requests_per_delivery < 1:
        raise ValueError("a delivery must hold at least one request")
    pending_requests = with_global_row_number(
        null_safe_anti_join(requests, landing_table.create().read(), ["request_id"]),
        ["request_id"],
        "place",
    )
    # Materialize the queue in sorted order so each batch reads only its own row range.
    queue = publish(pending_requests, resolve_output_folder(landing_table.spark, None))
    sent_count = 0
    total_count = queue.count()
    batch_size = requests_per_delivery or REQUESTS_PER_DELIVERY
    while sent_count < total_count:
        start_time = time.monotonic()
        batch = queue.filter(
            F.col("place").between(sent_count + 1, sent_count + batch_size)
        )
        landing_table.append(fetch_all(batch.drop("place"), transport, timeout_s))
        sent_count += batch_size
        batch_size = requests_per_delivery or compute_next_batch_size(
            batch_size, time.monotonic() - start_time
        )
    return landing_table.read()


def compute_next_batch_size(current_size: int, elapsed_s: float) -> int:
    """Size the next batch to take ``TARGET_BATCH_DURATION_S`` at the last batch's throughput, growing at most 2x."""
    target_size = int(
        current_size
        * TARGET_BATCH_DURATION_S
        / max(elapsed_s, TARGET_BATCH_DURATION_S / 2)
    )
    return min(max(target_size, REQUESTS_PER_DELIVERY), MAX_REQUESTS_PER_BATCH)


def poll_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts, document counts and latency by endpoint, UTC day and outcome."""
    responses = with_outcome(read_feed(spark, data_dir, "api_responses"))
    return responses.groupBy(
        "url", to_utc_date("requested_at").alias("day"), "outcome"
    ).agg(
        F.count("*").alias("request_count"),
        F.sum("doc_count").alias("doc_count"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )


def api_poll_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, insert: bool = True
) -> DataFrame:
    """Append documents from landed responses to the collection with generated ids, and return the new documents.

    A new collection is seeded from the ``position_docs`` feed, if it exists. Previously ingested responses
    are skipped. ``insert=False`` is a dry run that returns the documents without writing anything.
    """
    collection = Collection(spark, resolve_output_folder(spark, out_dir), data_dir)
    responses = read_feed(spark, data_dir, "api_responses")
    new_docs = (
        collection.append(responses)
        if insert
        else collection.new_documents(with_outcome(responses))
    )
    return with_message(
        new_docs.select(*ORIGIN_COLUMNS, *get_feed_columns("position_docs"))
    )


def api_poll_batched_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_size: int = 25
) -> DataFrame:
    """Write each poll run's documents in batches, and return a summary of each batch.

    A batch is flushed by the response that brings it to ``batch_size`` documents or more, and the remainder
    is flushed at the end of the run. With ``batch_size=0``, only the final flush occurs.
    """
    with cached(
        with_outcome(read_feed(spark, data_dir, "api_responses")).drop("body")
    ) as responses:
        documents = explode_documents(responses).join(
            _batches(responses, batch_size).drop("doc_count"), "request_id"
        )
        stored_docs = publish(
            documents, f"{resolve_output_folder(spark, out_dir)}/batched_docs"
        )
    return stored_docs.groupBy("poll_run_id", "batch_no").agg(
        F.min("request_id").alias("first_request_id"),
        F.max("request_id").alias("last_request_id"),
        F.count("*").alias("doc_count"),
        ((F.count("*") < batch_size) | F.lit(batch_size == 0)).alias("is_remainder"),
    )


def poll_batches_to_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_size: int = 25
) -> DataFrame:
    """Flush the buffered batches of all poll runs into the collection, and return the flushed documents.

    Batching is the same as in ``api_poll_batched_ingest``. Sequence numbers are assigned in flush order, so runs
    can interleave but each batch stays contiguous. Reruns create no duplicates and leave ids unchanged.
    """
    collection = Collection(spark, resolve_output_folder(spark, out_dir), data_dir)
    collection.append(read_feed(spark, data_dir, "api_responses"), batch_size)
    return collection.polled().filter("batch_no IS NOT NULL")


def api_to_position_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest landed responses into the collection, then load the typed position table.

    Each stage inserts only missing rows, so the job is safe to rerun after an interruption at any point.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    collection = Collection(spark, out_dir)
    collection.append(read_feed(spark, data_dir, "api_responses"))
    target = Table(
        spark,
        f"{out_dir}/polled_positions",
        f"{ORIGIN_SCHEMA}, {SCHEMAS['position_rows']}",
    )
    quarantine = Table(spark, f"{target.path}_rejects", REJECTS_SCHEMA)
    import_documents(with_parsed_json(collection.polled(), "doc"), target, quarantine)
    return target.read()


def with_outcome(responses: DataFrame) -> DataFrame:
    """Classify each response, adding ``outcome``, ``doc_count`` and ``docs`` (the raw JSON text of each document).

    Only the 'stored' outcome yields documents: one for an object, or one per element for an array of objects.
    """
    body = F.col("json")
    items = F.coalesce(as_array(body), F.array(body))
    outcome = (
        F.when(F.expr("failure IS NOT NULL OR http_status IS NULL"), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(body.isNull(), "malformed")
        .when(~F.forall("items", is_object), "not_documents")
        .when(F.size("items") == 0, "empty")
        .otherwise("stored")
    )
    is_stored = F.col("outcome") == "stored"
    raw_docs = F.when(is_object(body), F.array("body")).otherwise(members("body"))
    return with_column_no_pushdown(
        with_parsed_json(responses, "body").withColumn("items", items),
        "outcome",
        outcome,
    ).select(
        *responses.columns,
        "outcome",
        F.when(is_stored, F.size("items")).otherwise(0).alias("doc_count"),
        F.when(is_stored, raw_docs).alias("docs"),
    )


def explode_documents(classified_responses: DataFrame) -> DataFrame:
    """Explode responses classified by ``with_outcome`` into one ``(request_id, item_no, doc)`` row per document."""
    items = classified_responses.select(
        "request_id", F.posexplode("docs").alias("position", "doc")
    )
    return items.selectExpr("request_id", "position + 1 AS item_no", "doc")


def assign_flush_batches(classified_responses: DataFrame, batch_size: int) -> DataFrame:
    """Return the ``FLUSH_COLUMNS`` for each ``request_id`` that produced documents.

    A full batch is flushed by the request that fills it. A partial batch is flushed by the run's last request,
    even if that request failed.
    """
    batches = checkpoint(_batches(classified_responses, batch_size))
    is_full = (F.sum("doc_count") >= batch_size) & F.lit(batch_size > 0)
    batch_status = batches.groupBy("poll_run_id", "batch_no").agg(
        F.when(is_full, F.max("request_id")).alias("filled_by")
    )
    flush_points = skew_safe_join(
        batch_status,
        classified_responses.groupBy("poll_run_id").agg(
            F.max("request_id").alias("last")
        ),
        "poll_run_id",
    )
    flush_points = flush_points.withColumn(
        "flush_request_id", F.coalesce("filled_by", "last")
    )
    return batches.join(flush_points, ["poll_run_id", "batch_no"]).select(
        "request_id", *FLUSH_COLUMNS
    )


def filter_failed_responses(classified_responses: DataFrame) -> DataFrame:
    """Return failed requests and responses with invalid bodies. An empty array is not a failure."""
    return classified_responses.filter(~F.col("outcome").isin("stored", "empty"))


def with_message(documents: DataFrame) -> DataFrame:
    """Add each document's top-level ``message`` field as a column, or null if it is not a string."""
    parsed_docs = documents.withColumn(
        "message", field(F.try_parse_json("doc"), MESSAGE)
    )
    return parsed_docs.withColumn("message", as_string(F.col("message")))


def _batches(classified_responses: DataFrame, batch_size: int) -> DataFrame:
    doc_counts = (
        classified_responses.filter("doc_count > 0")
        .select("poll_run_id", "request_id", "doc_count")
        .distinct()
    )
    return assign_batches(
        doc_counts, "poll_run_id", "request_id", "doc_count", batch_size
    )
