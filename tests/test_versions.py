"""Past states of the feeds."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelcast.plans import versions
from panelcast.sources import feeds
from tests.conftest import duck_rows
from tests.helpers import as_multiset


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_and_past_states(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    history = versions.feed_version_history(spark, folder, scratch)
    want, columns = duck_rows(folder, versions.FEED_VERSION_HISTORY_SQL)
    assert history.columns == columns and as_multiset(history.collect()) == as_multiset(want)
    for name in versions.VERSIONED:
        rules = feeds.FEEDS[name]
        raw = feeds.read_named(spark, folder, rules.table)
        for moment in (datetime(2017, 3, 5), datetime(2017, 10, 1), datetime(2030, 1, 1)):
            then = feeds.ingest(raw.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")), rules)[0]
            assert as_multiset(versions.state_at(history, name, moment).collect()) == as_multiset(then.collect())
