"""Structured Streaming jobs that keep warehouse facts current.

Each job reads a feed as a file stream and applies every micro-batch with
`foreachBatch` to the versioned table store. A micro-batch's commit carries
the stream's batch id, so a batch replayed after a restart from the
checkpoint is recognised and skipped: each input row counts exactly once.
"""
