"""Structured Streaming jobs.

Each job takes streaming DataFrames and an ``output`` folder, and returns the started query. It
writes to the ``StoredTable`` at ``<output>/table`` (see ``sinks.read_output``) and checkpoints to
``<output>/checkpoint``. Restart the job with the same ``output`` to resume with exactly-once
semantics.

Without ``interval`` a job processes the available data and stops. With a trigger interval, such as
``"1 minute"``, it keeps running.
"""
