"""Structured Streaming jobs over the message topic.

Every job reads the topic (or a folder of message files) as a stream, keeps its progress
in a checkpoint, and writes with ``foreachBatch`` steps that are idempotent per batch id,
so a restart that replays a batch rewrites the same output instead of duplicating it.
"""
