"""Structured Streaming jobs over delivered trip files.

Deliveries land as files in a landing folder; each job reads them with
``readStream`` (one delivery per micro-batch) and keeps its progress and
state in a checkpoint folder, so a stopped job restarts where it left off
without losing or repeating a delivery.
"""

__all__ = []
