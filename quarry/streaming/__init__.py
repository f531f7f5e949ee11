"""Structured Streaming jobs over a watched folder of feed files.

``watch_feed`` turns a folder into a stream of raw lines. The jobs take that stream and start
``foreachBatch`` queries: each micro-batch is validated (spread over the cluster first when it
arrived as a single split) and processed with the same batch operators the table jobs use, written to its own
``batch_id=N`` folder in overwrite mode (so a retried batch replaces its output instead of
duplicating it) and the checkpoint records which files were consumed, so a restart neither
loses nor repeats a batch.
"""
from quarry.streaming.posts import stream_posts, stream_tag_days, tag_trends
from quarry.streaming.source import FEED_FILE_SCHEMA, watch_feed

__all__ = [
    "stream_posts",
    "stream_tag_days",
    "tag_trends",
    "FEED_FILE_SCHEMA",
    "watch_feed",
]
