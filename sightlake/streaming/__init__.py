"""Structured Streaming jobs.

These jobs do not use watermarks. Media time restarts for every source, so a global watermark
would drop each new video as late data, and ids must be deduplicated over the full history.
"""
