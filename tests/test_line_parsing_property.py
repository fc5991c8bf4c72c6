"""The fast log-line path agrees with the detailed checks on random lines."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filmpulse.plans import ingest
from filmpulse.sources.raw import RATING_LINES_SCHEMA

WHEN = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)

pieces = st.sampled_from(["::", ":", " ", "\t", "\r", "0", "1", "7", "10", "x", "-", "+", ".", "a"])
field = st.lists(pieces, max_size=6).map("".join)
lines = st.one_of(
    st.lists(field, min_size=1, max_size=6).map("::".join),
    st.lists(pieces, max_size=20).map("".join),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_fast_path_matches_detailed_checks(spark, batch):
    df = spark.createDataFrame([(line, WHEN) for line in batch], RATING_LINES_SCHEMA)
    detailed = sorted(
        (r.user_id, r.movie_id, r.rating, r.rated_at)
        for r in ingest.typed_ratings(ingest.check_rating_lines(df)).collect()
    )
    fast = sorted(
        (r.user_id, r.movie_id, r.rating, r.rated_at) for r in ingest.valid_ratings(df).collect()
    )
    assert fast == detailed
    rejected = ingest.rejected_lines(df).count()
    assert rejected + len(fast) == len(batch)
