"""Structured Streaming jobs over the message topic and the landing folders.

Every job checkpoints its progress and writes each micro-batch into its own
``batch_id=N`` folder, overwriting that folder if the batch is replayed after a
failure. A replay therefore never doubles a row, and readers resolve the
folders into the current table (newest batch wins per key).
"""
