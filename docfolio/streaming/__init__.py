"""Structured Streaming jobs. They take the same ``spark``, ``source`` and ``target`` arguments as the batch jobs."""
