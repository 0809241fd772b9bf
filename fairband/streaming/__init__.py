"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Corrections arrive weeks late, so no job uses a watermark. Instead, each job merges micro-batches by
version number. Results are therefore independent of batch boundaries, arrival order and duplicates,
and replaying an interrupted batch is idempotent.

Each job function returns an unstarted writer. Set a trigger and start it, or pass it to
:func:`fairband.streaming.runner.run_available_now`.
"""
