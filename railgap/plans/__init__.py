"""Batch jobs, organized into one package per subject area.

A *job* is a function of ``(spark, data_dir)`` that reads its input tables and returns a DataFrame.
Jobs that write output also take ``out_dir``, and a rerun with the same ``out_dir`` overwrites that
output. The steps of a job are plain DataFrame-to-DataFrame transformations.
"""
