"""Incremental versions of the consolidation, summary and demand jobs.

Line export files are read as a file stream.  Each micro-batch is handled in
``foreachBatch`` and written to a folder named after its batch id, replacing
that folder if the batch is replayed after a failure; the stream's checkpoint
records which batches are committed.  Together that gives exactly-once
results: no input is lost or counted twice across restarts.
"""
