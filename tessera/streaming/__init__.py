"""Structured Streaming forms of the incremental staging and the running marts.

Each job reads exported files as they arrive (``readStream`` over a folder),
keeps its progress in a checkpoint so a restart neither loses nor repeats
input, and writes through ``foreachBatch`` into partitions keyed by the batch
id, so a batch replayed after a failure overwrites its own output instead of
adding to it. ``trigger(availableNow=True)`` drains what is there and stops.
"""
