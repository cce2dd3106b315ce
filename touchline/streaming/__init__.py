"""Structured Streaming jobs.

Each job takes a lake and a streaming DataFrame and returns a writer with its checkpoint location
set, ready for `runner.run_available_now` or a custom trigger. Results can be corrected weeks later,
so no job uses a watermark: the stored output is independent of input order and batching.
"""
