"""Structured Streaming jobs over the feed and the transactions table.

Late rows are never dropped, so no watermark is set: results are revised as
late rows arrive. Each job writes its micro-batches idempotently (a batch
replayed after a restart is skipped if its output is complete) and keeps its progress in
a checkpoint under the shared work folder.
"""
