"""Structured Streaming jobs: ingest of lines and archives, running summaries.

Every job keeps a checkpoint, so a stopped query restarts where it left
off.  Sinks are written from ``foreachBatch`` in a way that makes a replayed
micro-batch harmless: ingest batches overwrite their own ``batch_id``
partition, and aggregations merge the state store's full current values
(not increments) into stored tables, replacing rows by key.
"""
