"""Streaming jobs over the app log."""

from dimstack.streaming.app_log import (app_log_stream_ingest, event_counts_stream_windows,
                                        streaming_sessions)

__all__ = ["app_log_stream_ingest", "event_counts_stream_windows", "streaming_sessions"]
