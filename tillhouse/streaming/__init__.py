"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each job takes a `Warehouse` and a streaming DataFrame, and returns a writer that checkpoints to that warehouse.
Start it with any trigger, or pass it to `run_available_now`. All sinks are idempotent on batch replay, so a restart
neither loses nor duplicates data. No job sets a watermark: purchase lines can arrive months late and must all be
counted.
"""
