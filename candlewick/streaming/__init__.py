"""Incremental jobs on Structured Streaming.

Each job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint folder and upserts every micro-batch into a stored table through
``foreachBatch``. Upserts are newest-wins by an explicit ordering, so a
micro-batch replayed after a failure writes the same rows again and a restart
from the checkpoint neither loses nor doubles input.
"""
