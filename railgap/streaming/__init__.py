"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the available data and returns its table; rerun it with the same ``out_dir`` to
resume from the checkpoint. Corrections may arrive months late and must still be applied, so there
are no watermarks. Row-level state is therefore stored in partitioned tables, and Spark's state
store holds only aggregates per stop, zone or time window.
"""
