"""Batch jobs that write tables.

Each entry point reads the dataset in `data_dir`, writes to the dataset in `output_dir` and returns
its main result from the output tables. If `output_dir` is omitted, it writes to a new directory
under `spark.checkpoint.dir`. Inputs are never modified. Jobs are idempotent and safe to rerun after
an interruption, except for the menu change jobs, which append rows on every run.
"""
