"""Structured Streaming jobs over order lines as they land.

Every sink is a ``foreachBatch`` that writes the batch's rows into its own
``batch_id=<n>`` partition with dynamic partition overwrite. When a query
restarts from its checkpoint, Spark replays an unfinished batch with the same
id and the same input, which overwrites the same partition: each line is
counted and stored exactly once however often the job is stopped.
"""

from martwright.streaming.ingest import file_report, start_landing_ingest
from martwright.streaming.quality import current_counters, start_quality_counters
from martwright.streaming.revenue import current_daily_revenue, start_daily_revenue
from martwright.streaming.sources import landing_csv_stream, line_stream

__all__ = [
    "current_counters",
    "current_daily_revenue",
    "file_report",
    "landing_csv_stream",
    "line_stream",
    "start_daily_revenue",
    "start_landing_ingest",
    "start_quality_counters",
]
