"""Idempotent batch jobs that read from :class:`Feeds` and write to a :class:`Warehouse`."""
