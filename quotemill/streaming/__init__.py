"""Structured Streaming jobs over the landing zone.

Each job returns its running query. By default it stops after processing all available data, so a
scheduler can start it after every pull; with ``every="1 minute"`` it keeps running at that trigger
interval. It resumes from its ``progress`` checkpoint directory, which must be on shared storage.
"""
