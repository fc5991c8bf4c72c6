"""The parallel fetcher with a stand-in service made up for the tests."""

from __future__ import annotations

import json
import time

import pytest

from filmpulse.plans import ingest
from filmpulse.sources.fetch import Politeness, fetch_payloads

QUICK = Politeness(attempts=2, first_pause=0.001)


def made_up_body(movie_id):
    return json.dumps({"Title": "Made Up", "Released": "05 Jun 2013", "imdbID": movie_id, "Response": "True"})


@pytest.fixture
def service():
    """Film 2 always times out, 3 is unknown, 4 is busy at first, 5 is cut off twice, 6 needs another login."""
    bodies = {f"tt000000{n}": made_up_body(f"tt000000{n}") for n in range(10)}

    def fetch(request, attempt):
        body = bodies[request["movie_id"]]
        number = int(request["movie_id"][-1])
        if number == 2:
            raise TimeoutError("read timeout")
        if number == 3:
            return 200, '{"Response": "False", "Error": "Title not found"}', None
        if number == 4 and attempt < 3:
            return 429, None, "HTTP 429 Too Many Requests"
        if number == 5 and attempt < 2:
            return 200, body[:40], None
        if number == 6:
            return 401, None, "HTTP 401 Unauthorized"
        return 200, body, None

    return fetch


def films(spark, numbers):
    return spark.createDataFrame([(f"tt000000{n}",) for n in numbers], "movie_id string")


def requests_by_film(log):
    made = {}
    for r in log.orderBy("fetched_at").collect():
        made.setdefault(int(r.requested_id[-1]), []).append(r.http_status)
    return made


def test_each_film_is_requested_once_and_failures_are_repeated_and_recorded(spark, service):
    found = fetch_payloads(films(spark, [1, 1, 2, 3]), service, 3, QUICK).collect()
    log = spark.createDataFrame(found, "requested_id string, fetched_at timestamp, http_status int, payload string, error string")
    assert requests_by_film(log) == {1: [200], 2: [None, None], 3: [200]}
    failed = [r for r in found if r.requested_id == "tt0000002"]
    assert all(r.payload is None and "timeout" in r.error for r in failed)
    catalog, rejects = ingest.parse_payloads(log)
    assert [r.movie_id for r in catalog.collect()] == ["tt0000001"]
    assert rejects.count() == 1


def test_a_task_keeps_to_its_rate(spark, service):
    start = time.monotonic()
    polite = Politeness(requests_per_second=20)
    assert fetch_payloads(films(spark, [1, 7, 8, 9]), service, 1, polite).count() == 4
    assert time.monotonic() - start >= 3 / 20
    assert [Politeness(longest_pause=3).pause(n) <= min(3, 2 ** (n - 1)) for n in range(1, 6)] == [True] * 5
