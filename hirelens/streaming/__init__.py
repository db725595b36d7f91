"""Incremental loads and streaming counts with Structured Streaming.

All jobs read file streams with ``trigger(availableNow=True)``: they process
every file present, then stop, and a later run with the same checkpoint
resumes after the last committed micro-batch. Loads write through
``foreachBatch`` into a versioned warehouse table; each version's manifest
records the micro-batch id and the files or crawls it applied, so a
micro-batch that Spark replays after a failure is not applied twice.
"""
