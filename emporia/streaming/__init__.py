"""Structured Streaming versions of the jobs that run continuously.

Streams read a table's files as they arrive (file source, with its own log of processed files),
keep state in the checkpoint location, and publish through ``foreachBatch`` sinks that write each
micro-batch under its batch id, so a batch replayed after a failure overwrites, never duplicates.
Re-running a stream with the same output folder resumes where it stopped.
"""
