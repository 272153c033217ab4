"""Tests that the number of state store partitions scales with the input backlog."""

from pathlib import Path

from shoptrail.streaming.event_time import stream_session_spend
from tests.compare import assert_same_rows


def test_session_state_partitions_scale_with_backlog(spark, busy_dir, output):
    sessions_df = stream_session_spend(spark, busy_dir, output).select(
        "user_id", "events", "amount"
    )
    assert_same_rows(sessions_df, [(str(user_id), 4, 100) for user_id in range(30)])
    assert len(list(Path(output).glob("checkpoints/sessions/state/0/[0-9]*"))) == 13
