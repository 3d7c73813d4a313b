"""The pipeline's jobs as Structured Streaming queries.

Every query keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended. Sinks are exactly-once: the file sink commits through its
own log, and each ``foreachBatch`` step is idempotent (it only overwrites the
partitions it computes, or only appends ids not stored yet), so replaying a
batch after a failure changes nothing.
"""

from textvec.streaming.copy_files import copy_files_stream, embedded_copy_files, process_copy_files
from textvec.streaming.jobs import (
    clean_tags_stream,
    embed_articles_stream,
    embedded_articles,
    load_collection_stream,
    search_requests_stream,
    search_volume_state,
    search_volume_stream,
    stream_clean_tags,
    stream_embed_articles,
    stream_load_collection,
    stream_search_requests,
    stream_search_volume,
)

__all__ = [
    "clean_tags_stream",
    "copy_files_stream",
    "embedded_articles",
    "embedded_copy_files",
    "process_copy_files",
    "embed_articles_stream",
    "load_collection_stream",
    "search_requests_stream",
    "search_volume_state",
    "search_volume_stream",
    "stream_clean_tags",
    "stream_embed_articles",
    "stream_load_collection",
    "stream_search_requests",
    "stream_search_volume",
]
