"""Structured Streaming intake of the sales log and of event registrations.

Each job reads its log with ``readStream`` and handles every micro-batch in
a ``foreachBatch`` sink that reuses the batch jobs' logic. Sinks write each
micro-batch's output under its batch id and then record the batch in a
ledger, so a batch replayed after a restart overwrites its own output and
readers only ever see committed batches: outcomes are emitted exactly once.
"""
