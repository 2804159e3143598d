"""Structured Streaming jobs.

They take the same arguments as the batch jobs, plus :class:`StreamOptions`. Each job updates its
output tables incrementally and returns their contents when the stream ends. Call it again with the
same ``output_dir`` to resume. Results do not depend on batch boundaries, arrival order, duplicate
rows or restarts. Jobs that read files, logs or runs can also stream from a ``ReportTree``.
"""

from kneepoint.streaming.runner import StreamOptions

__all__ = ["StreamOptions"]
