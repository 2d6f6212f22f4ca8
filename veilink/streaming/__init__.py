"""Streaming jobs: received tables are watched as landing folders of Parquet files.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to its own ``batch_id=N`` folder, replacing that folder when a
batch is replayed after a stop, so output is exactly once. The final tables
are read back from those folders.

A job keeps all its files in a run folder. Called again with the same ``run``, it reads only files that arrived since and
continues its tables; without one it starts afresh in a new folder.
"""
