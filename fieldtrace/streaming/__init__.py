"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No stream uses a watermark, because records can arrive months late and must still be processed.
State is bounded by the season instead: each season uses a new workspace.
"""
