"""Incremental jobs built on Structured Streaming.

Both jobs must remember first tries and delivered recipients for good, so their state has
no watermark.  A first stream reduces new rows, a second one merges them into state keyed by
participant or account.  Batch N of the second writes only its own folders, so a replay after
a restart rewrites the same rows.
"""
