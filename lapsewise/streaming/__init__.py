"""Structured Streaming versions of the ingest and summary jobs.

Each job reads its table as a file stream (new files are picked up as they
land), keeps progress in a checkpoint folder so that a restarted job resumes
without losing or repeating records, and writes through an exactly-once or
idempotent sink. With ``trigger(availableNow=True)`` a job processes what is
there and stops, which is how it runs in batch schedules and tests.
"""

from lapsewise.streaming.activity import (
    stream_customer_activity_state,
    stream_daily_activity,
    stream_dedup_activity,
)
from lapsewise.streaming.upload import stream_upload_ingest

__all__ = [
    "stream_dedup_activity",
    "stream_customer_activity_state",
    "stream_daily_activity",
    "stream_upload_ingest",
]
