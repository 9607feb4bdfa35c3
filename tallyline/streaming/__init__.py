"""Structured Streaming jobs that incrementally update stored results.

Every ``start_*`` function takes a streaming DataFrame and a path for its tables and checkpoint,
and returns the running query. By default the query processes all available data and stops; with
``every="1 minute"`` it keeps running at that trigger interval. Restarting on the same path resumes
from the checkpoint with exactly-once semantics.

None of the jobs uses a watermark, since late data must be included no matter how late it arrives.
"""
