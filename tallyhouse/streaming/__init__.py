"""Structured Streaming jobs that process incoming files.

A correction may arrive years after the original order line, so no watermark could safely evict
state. These jobs therefore keep state in stored tables rather than executor memory. Every step is
idempotent: a duplicate file or a micro-batch retried after a failure has no further effect.
"""
