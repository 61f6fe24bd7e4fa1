"""Structured Streaming jobs over the gift extract rows as they land.

Every job reads a folder where extract files land, processes micro-batches
with a checkpoint location (so a restart resumes from saved progress), and
writes each micro-batch's output to a folder named after the batch id.  A
batch replayed after a failure finds its folder complete and skips it, so
output is written exactly once per batch.  Results are read back by
combining the complete batch folders.
"""
