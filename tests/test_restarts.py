"""Tests that streaming results are independent of batch boundaries and of restarts after a stop or crash."""

from __future__ import annotations

from functools import partial

import pytest

from tests.comparing import rows
from tests.landing import LandingZone
from tidegate.analytics.row_functions import (
    FIRST_LAST_ITEM,
    FIRST_LAST_ITEM_SCHEMA,
    NEAREST_SCHEMA,
    nearest_profile,
)
from tidegate.jobs import carts, late_data, tokens
from tidegate.sources import feeds
from tidegate.streaming.settings import ChangedSettingError

TOPIC = [feeds.BEHAVIOR_TOPIC]
NAMED = [feeds.NAMED_EVENT_LINES]
TOKENS = [feeds.TOKEN_LINES]
BOTH = [feeds.BEHAVIOR_LINES, feeds.USER_INFO_LINES]
FARES = [feeds.PAY_CARD_FEED]
EMIT_ONCE_JOBS = {"user_activity", "cumulative", "all_events"}
PROCESSING_TIME_JOBS = [
    "token_volume",
    "cogroup",
    "window_join",
    "interval_join",
    "cogroup_function",
    "carts",
]


def test_rejects_restart_incompatible_with_stored_state(spark, tmp_path):
    landing = LandingZone(tmp_path / "in")
    output = tmp_path / "out"
    landing.deliver_lines(("10:00:00", "a"))
    run_job = partial(tokens.count_tokens, spark, landing.path, str(output))
    assert rows(run_job(size="3 minutes")) == rows(run_job(size="180 seconds"))
    with pytest.raises(ChangedSettingError, match="size is 0:01:00"):
        run_job(size="1 minute")

    (output / "checkpoint").rename(output / "mislaid")
    with pytest.raises(ChangedSettingError, match="checkpoint id"):
        run_job()


@pytest.mark.parametrize(
    "job", [late_data.route_late_events, late_data.count_events_guarded]
)
def test_rejects_restart_with_changed_watermark_delay(spark, tmp_path, job):
    paths = LandingZone(tmp_path / "in").path, str(tmp_path / "out")
    job(spark, *paths)
    with pytest.raises(ChangedSettingError, match="delay is 0:01:00"):
        job(spark, *paths, delay="1 minute")
