"""Call an external service once per row across Spark tasks, under a cluster-wide rate limit.

Spark may run a task twice, so the results of these stages must be materialized before downstream use. The
jobs in ``zonesift.plans`` do that. Services are plain functions supplied by the caller. Each receives its
request as a dict containing every column of the request row. Lookups and fetches are timestamped with the
time of the call, in UTC; nothing else in the library reads the clock.
"""

import logging
import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise
from queue import Empty, SimpleQueue
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.schemas import TRANSLATIONS_SCHEMA, parse_schema

logger = logging.getLogger(__name__)

ANSWER_SCHEMA = parse_schema("qname qtype pos rdata status asked_at")
RESPONSE_SCHEMA = parse_schema(
    "domain url http_status error_kind error body fetched_at"
)

# Takes ``qname`` and ``qtype``; returns the records as zone-file text.
Resolver = Callable[[dict], Sequence[str]]
# Takes ``domain`` and ``url``; returns the HTTP status and the body.
Fetcher = Callable[[dict], tuple[int | None, str | None]]
# Takes ``text``; returns its language and its English translation.
Translator = Callable[[dict], tuple[str, str | None]]

# Maps a request to its result rows.
_ServiceCall = Callable[[dict], Iterable[dict]]

# A task flushes its buffered responses when either limit is reached.
_MAX_BUFFERED_ROWS = 1024
_MAX_BUFFERED_CHARS = 16 << 20
_SLOW_REPLY_SECONDS = 2
# A task starts another worker thread if no response arrives within this timeout.
_POLL_TIMEOUT_SECONDS = 0.001


class ServiceFailure(Exception):
    """Raised by a service to report a classified failure: a DNS status or a fetch's ``error_kind``.

    ``details`` are additional columns for the failure row, such as ``http_status``.
    """

    def __init__(self, kind: str, message: str | None = None, **details):
        super().__init__(kind, message)
        self.failure_columns = {"error_kind": kind, "error": message, **details}


class ServiceWithContext(NamedTuple):
    """Wrapper for a service that needs extra request columns, such as a proxy or a cached response.

    ``inform`` joins those columns onto the requests. Jobs call it before splitting the requests into batches,
    so the joined table is read once regardless of the number of batches.
    """

    service: Callable
    inform: Callable[[DataFrame], DataFrame]


def prepare_service_requests(
    requests: DataFrame, service: Callable | ServiceWithContext
) -> tuple[DataFrame, Callable]:
    """Return the requests enriched with any columns the service needs, and the unwrapped service function."""
    return (
        (service.inform(requests), service.service)
        if isinstance(service, ServiceWithContext)
        else (requests, service)
    )


def _failure_columns(error: Exception, default_kind: str) -> dict:
    """Convert an exception to its ``error_kind``, ``error`` and detail columns.

    A task has its own copy of this module, while an installed service raises ``ServiceFailure`` from another copy.
    The exception is therefore identified by its attribute rather than by its class.
    """
    return getattr(error, "failure_columns", None) or {
        "error_kind": default_kind,
        "error": repr(error),
    }


@dataclass(frozen=True)
class Pace:
    """Rate limit and concurrency settings for service calls.

    At most ``per_second`` calls start per second across the cluster; None disables the limit. The rate is split
    evenly across ``tasks``, each of which keeps up to ``threads`` calls in flight.
    """

    per_second: float | None
    tasks: int = 8
    threads: int = 200

    def __post_init__(self):
        if (
            self.tasks < 1
            or self.threads < 1
            or (self.per_second is not None and self.per_second <= 0)
        ):
            raise ValueError("rate, tasks and threads must be positive")

    @classmethod
    def of(cls, per_second: float | None) -> "Pace":
        """Create settings with enough tasks to reach the given rate even when responses are slow."""
        return cls(
            per_second,
            max(
                cls.tasks,
                math.ceil((per_second or 0) * _SLOW_REPLY_SECONDS / cls.threads),
            ),
        )


def _rate_limit(call: _ServiceCall, interval: float) -> _ServiceCall:
    """Wrap ``call`` so that invocations start at least ``interval`` seconds apart across all threads."""
    lock, last_start_time = threading.Lock(), time.monotonic()

    def throttled_call(request: dict) -> Iterable[dict]:
        nonlocal last_start_time
        with lock:
            last_start_time = start_time = max(
                last_start_time + interval, time.monotonic()
            )
        time.sleep(max(0.0, start_time - time.monotonic()))
        return call(request)

    return throttled_call if interval else call


def _call_concurrently(
    call: _ServiceCall, requests: Iterable[dict], threads: int
) -> Iterator[Iterable[dict]]:
    """Run calls concurrently and yield responses in completion order, applying backpressure to ``requests``.

    Threads are added only while waiting for a response, since waking one costs more than a call that returns immediately.
    """
    if threads == 1:
        yield from map(call, requests)
        return
    request_queue, response_queue, workers, num_pending = (
        SimpleQueue(),
        SimpleQueue(),
        [],
        0,
    )

    def run_worker() -> None:
        try:
            for request in iter(request_queue.get, None):
                response_queue.put(call(request))
        except BaseException as error:
            response_queue.put(error)

    def wait_for_response() -> Iterable[dict]:
        while True:
            try:
                response = response_queue.get(
                    timeout=_POLL_TIMEOUT_SECONDS if len(workers) < threads else None
                )
            except Empty:
                workers.append(pool.submit(run_worker))
                continue
            if isinstance(response, BaseException):
                raise response
            return response

    with ThreadPoolExecutor(threads) as pool:
        try:
            for request in requests:
                if num_pending == 2 * threads:
                    yield wait_for_response()
                else:
                    num_pending += 1
                request_queue.put(request)
            yield from (wait_for_response() for _ in range(num_pending))
        finally:
            for _ in range(threads):
                request_queue.put(None)


def _column_to_list(column: pa.Array) -> list:
    """Like ``to_pylist``, but strings, lists and structs are converted in bulk, which is many times faster."""
    if pa.types.is_string(column.type) or pa.types.is_boolean(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(column.type) and len(column):
        items = _column_to_list(column.values)
        spans = pairwise(column.offsets.to_numpy().tolist())
        return [
            None if is_null else items[start:end]
            for is_null, (start, end) in zip(_column_to_list(column.is_null()), spans)
        ]
    if pa.types.is_struct(column.type) and column.type.num_fields:
        names = column.type.names
        rows = zip(*map(_column_to_list, column.flatten()))
        return [
            None if is_null else dict(zip(names, row))
            for is_null, row in zip(_column_to_list(column.is_null()), rows)
        ]
    return column.to_pylist()


def _batch_to_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*map(_column_to_list, batch.columns)))


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        for value in row.values():
            if isinstance(value, str):
                buffered_chars += len(value)
        if len(buffer) == _MAX_BUFFERED_ROWS or buffered_chars >= _MAX_BUFFERED_CHARS:
            yield buffer
            buffer, buffered_chars = [], 0
    if buffer:
        yield buffer


def call_service(
    requests: DataFrame,
    partition_key: str,
    call: _ServiceCall,
    output_schema: StructType,
    pace: Pace,
) -> DataFrame:
    """Apply ``call`` to each request within the limits of ``pace`` and return the resulting rows.

    When a rate limit is set, requests are first repartitioned by ``partition_key``.
    """
    interval = 0.0
    if pace.per_second is not None:
        # A speculative attempt would also call the service, so budget for two attempts per task when speculation is on.
        attempts_per_task = (
            2
            if requests.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
            else 1
        )
        interval = pace.tasks * attempts_per_task / pace.per_second
        requests = requests.repartition(pace.tasks, partition_key)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        request_rows = chain.from_iterable(map(_batch_to_dicts, batches))
        response_rows = chain.from_iterable(
            _call_concurrently(_rate_limit(call, interval), request_rows, pace.threads)
        )
        for rows in _batch_rows(response_rows):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    return requests.mapInArrow(process_partition, output_schema)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def resolve_questions(
    questions: DataFrame, resolver: Resolver, pace: Pace
) -> DataFrame:
    """Resolve DNS questions into one row per record, or one per failed question with the failure as its ``status``."""

    def resolve(question: dict) -> list[dict]:
        request_fields = {
            "qname": question["qname"],
            "qtype": question["qtype"],
            "asked_at": _utc_now(),
        }
        try:
            records, status = [str(record) for record in resolver(question)], "noanswer"
        except Exception as error:
            default_kind = "timeout" if isinstance(error, TimeoutError) else "servfail"
            records, status = [], _failure_columns(error, default_kind)["error_kind"]
        rows = [
            {**request_fields, "pos": pos, "rdata": record, "status": "ok"}
            for pos, record in enumerate(records)
        ]
        return rows or [{**request_fields, "pos": 0, "status": status}]

    return call_service(questions, "qname", resolve, ANSWER_SCHEMA, pace)


def build_home_page_requests(domains: DataFrame) -> DataFrame:
    """Return each distinct non-null ``domain``, without normalizing it, with its home page ``url``."""
    unique_domains = domains.select("domain").where("domain IS NOT NULL").distinct()
    return unique_domains.withColumn("url", concat(lit("https://"), "domain"))


def fetch_urls(
    requests: DataFrame, fetcher: Fetcher, pace: Pace, keep: Sequence[str] = ()
) -> DataFrame:
    """Fetch each URL and return one response per request. Failures have an ``error_kind`` and an error message.

    Columns in ``keep`` are passed through from request to response and are not sent to the fetcher.
    """

    def fetch(request: dict) -> list[dict]:
        request_fields = {
            "domain": request["domain"],
            "url": request["url"],
            "fetched_at": _utc_now(),
        }
        request_fields |= {name: request.pop(name) for name in keep}
        try:
            status, body = fetcher(request)
            result_fields = {"http_status": status, "body": body}
        except Exception as error:
            result_fields = _failure_columns(error, "other")
        return [result_fields | request_fields]

    output_schema = StructType(
        [*RESPONSE_SCHEMA, *(requests.schema[name] for name in keep)]
    )
    return call_service(requests, "url", fetch, output_schema, pace)


def translate_texts(texts: DataFrame, translator: Translator, pace: Pace) -> DataFrame:
    """Return one translation row per text. Failed calls are logged and produce no row, so the text stays in the backlog."""

    def translate(request: dict) -> list[dict]:
        try:
            language, translation = translator(request)
        except Exception as error:
            logger.warning("a translation failed: %r", error)
            return []
        return [
            {"text": request["text"], "language": language, "translation": translation}
        ]

    return call_service(texts, "text", translate, TRANSLATIONS_SCHEMA, pace)
