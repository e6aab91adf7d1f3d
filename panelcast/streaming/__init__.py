"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Corrections can arrive years late, so no watermark would be safe and nothing is held in operator
state. Each micro-batch is committed to stored tables under its batch id instead, which makes
replays after a restart idempotent and the result independent of arrival order and batching.
"""
