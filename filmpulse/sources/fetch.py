"""Parallel, polite requests to a catalog service.

:func:`fetch_payloads` spreads the requests over ``partitions`` tasks, and every
task calls the caller's ``fetch`` function for its films one after the other, so
``partitions`` bounds the open connections.  :class:`Politeness` bounds the rate
of each task and says how often and how late a failed request is repeated.

The result has the shape of the catalog fetch log (``requested_id, fetched_at,
http_status, payload, error``) with one row per request made, failed ones
included, so it can be appended to that log.  A failure is recorded in ``error``
and never fails the task.  Write the result before using it: every action on it
fetches again.  :mod:`filmpulse.plans.catalog_fetch` does so in rounds.
"""

from __future__ import annotations

import datetime
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from filmpulse.sources.raw import MOVIE_PAYLOADS_SCHEMA

#: fetch(request, attempt) -> (http_status or None, body or None, error text or None).
#: ``request`` holds the film's row of the requests table, ``attempt`` counts its earlier requests.
Fetch = Callable[[dict, int], tuple[int | None, str | None, str | None]]

#: Answers handed on at once; a task holds no more of them in memory.
ANSWERS_AT_ONCE = 100


@dataclass(frozen=True)
class Politeness:
    """How a task treats the service."""

    requests_per_second: float | None = None  # of each task; None for no limit
    attempts: int = 3  # per film, before it is left to a later round
    first_pause: float = 1.0  # seconds before the first repetition, doubled for each further one
    longest_pause: float = 60.0

    def pause(self, failures: int) -> float:
        """Seconds to wait after so many failures; drawn at random, so tasks don't come back all at once."""
        return random.uniform(0.5, 1.0) * min(self.longest_pause, self.first_pause * 2 ** (failures - 1))


def is_transient(status: int | None) -> bool:
    """Whether the same request may succeed a moment later: no response, too many requests, or a fault of the server."""
    return status is None or status == 429 or status >= 500


def _requests(request: dict, fetch: Fetch, politeness: Politeness, take_turn: Callable[[], None]) -> Iterator[tuple]:
    """Request one film until it is answered, refused for good, or out of attempts."""
    made = request.pop("requests_made", None) or 0
    for failures in range(1, politeness.attempts + 1):
        take_turn()
        try:
            status, body, error = fetch(request, made + failures - 1)
        except Exception as exc:  # one failed request must not fail the task
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        yield request["movie_id"], datetime.datetime.now(datetime.timezone.utc), status, body, error
        if not is_transient(status):
            return
        if failures < politeness.attempts:
            time.sleep(politeness.pause(failures))


def fetch_payloads(requests: DataFrame, fetch: Fetch, partitions: int, politeness: Politeness = Politeness()) -> DataFrame:
    """Request every distinct ``movie_id`` of ``requests`` in parallel; one row per request made.

    Further columns are handed to ``fetch`` with the film, but for
    ``requests_made``, which says how often it was requested before.
    """
    schema = to_arrow_schema(MOVIE_PAYLOADS_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_at = time.monotonic()

        def take_turn() -> None:
            nonlocal free_at
            if politeness.requests_per_second:
                time.sleep(max(0.0, free_at - time.monotonic()))
                free_at = max(free_at, time.monotonic()) + 1 / politeness.requests_per_second

        answers = []
        for batch in batches:
            for request in batch.to_pylist():
                answers += _requests(request, fetch, politeness, take_turn)
                if len(answers) >= ANSWERS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*answers), schema.types)], schema=schema)
                    answers = []
        if answers:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*answers), schema.types)], schema=schema)

    distinct = requests.where(F.col("movie_id").isNotNull()).dropDuplicates(["movie_id"])
    return distinct.repartition(partitions, "movie_id").mapInArrow(run, MOVIE_PAYLOADS_SCHEMA)
