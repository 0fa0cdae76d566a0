"""Structured Streaming jobs.

No job uses a watermark, because data can arrive months late and must still be processed. Spark
replays interrupted micro-batches, so every sink here is idempotent.
"""
