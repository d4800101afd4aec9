"""Structured Streaming jobs.

Each job takes its input streams and a store, and returns a writer that checkpoints to that store. The caller sets
the trigger. Responses can arrive days late and must still be processed, so no job sets a watermark.
"""
