"""Incremental and streaming jobs.

* :mod:`.records` -- clean record files as they arrive (Structured Streaming,
  exactly-once file sink with a checkpoint).
* :mod:`.pairs` -- score arriving pair files with the shared-id rule.
* :mod:`.upsert` -- merge record shards into a cleaned table by key, newest
  version winning, resumable; keep pair features current after each merge.
"""
