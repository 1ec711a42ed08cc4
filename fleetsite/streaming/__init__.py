"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and an output folder, stores its checkpoint there, and returns
the running query. With an ``interval`` it runs until stopped; without one it processes the available
data and terminates. No job uses a watermark: late reports are never dropped, so the stored tables
always match a batch run over the same input.
"""
