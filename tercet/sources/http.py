"""Fetch a DataFrame of URLs in parallel on the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tercet.operators.frames import register_pickle_by_value
from tercet.sources.feeds import SCHEMAS

register_pickle_by_value(__name__)

TIMEOUT_S = 10.0

# Takes a request row and a timeout. Returns the status and body, or raises if there is no response.
Transport = Callable[[dict, float], tuple[int, str | None]]


def build_requests(
    spark: SparkSession, urls: Sequence[str], repeat: int = 1, first_request_id: int = 0
) -> DataFrame:
    """Build ``repeat`` requests per URL for one poll run, using ``first_request_id`` as the ``poll_run_id``."""
    return spark.range(len(urls) * repeat).select(
        (F.col("id") + first_request_id).alias("request_id"),
        F.lit(first_request_id).cast("bigint").alias("poll_run_id"),
        F.get(F.lit(list(urls)), (F.col("id") % len(urls)).cast("int")).alias("url"),
    )


def http_get(request: dict, timeout_s: float) -> tuple[int, str]:
    """GET the request's ``url`` and return the status and body. HTTP error statuses do not raise."""
    if not request["url"].lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {request['url']}")
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout_s)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


def fetch_all(
    requests: DataFrame,
    transport: Transport = http_get,
    timeout_s: float = TIMEOUT_S,
    tasks: int | None = None,
    requests_per_task: int = 8,
) -> DataFrame:
    """Return one ``api_responses`` row per ``(request_id, poll_run_id, url)``, including failed requests.

    At most ``tasks * requests_per_task`` requests run concurrently. Every action on the result resends the
    requests, as does a task retry, so write the result to storage before using it.
    """
    schema = StructType.fromDDL(SCHEMAS["api_responses"])
    send = partial(
        _send_batches,
        partial(_send, transport, timeout_s),
        requests_per_task,
        to_arrow_schema(schema),
    )
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks, "request_id").mapInArrow(send, schema)


def _send_batches(
    send: Callable[[dict], dict],
    at_once: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(at_once) as pool:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(pool.map(send, batch.to_pylist())), schema
            )


def _send(transport: Transport, timeout_s: float, request: dict) -> dict:
    requested_at = datetime.now(UTC)
    start_time = time.monotonic()
    status = body = failure = None
    try:
        status, body = transport(request, timeout_s)
    except (OSError, ValueError, http.client.HTTPException) as error:
        timed_out = isinstance(error, TimeoutError) or isinstance(
            getattr(error, "reason", None), TimeoutError
        )
        failure = "timeout" if timed_out else "unreachable"
    return request | {
        "requested_at": requested_at,
        "http_status": status,
        "elapsed_ms": round((time.monotonic() - start_time) * 1000),
        "failure": failure,
        "body": body,
    }
