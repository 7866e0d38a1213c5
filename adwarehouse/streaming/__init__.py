"""Structured Streaming versions of ingest and enrichment.

Feed files land in dated folders (``<landing>/<YYYYMMDD>/<file>``) and are
read as a file stream of text lines.  Each job writes one file sink
partitioned by ``output``: ``rows`` for parsed or enriched rows and
``rejects`` for short lines.  The file sink's commit log and the checkpoint
make every line land exactly once across stops and restarts, whatever the
batching.
"""

from adwarehouse.streaming.feeds import (
    read_landing,
    read_sink,
    start_distinct_stream,
    start_enrich_stream,
    start_ingest_stream,
)

__all__ = ["read_landing", "read_sink", "start_distinct_stream", "start_enrich_stream", "start_ingest_stream"]
