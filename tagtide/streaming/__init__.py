"""Streaming jobs that update tables as input files arrive.

Late rows are never dropped, so no job sets a watermark. Progress is checkpointed in the output
folder and every batch is idempotent, so restarting a job on the same folders neither loses nor
duplicates input. Input tables must be append-only: rows in a rewritten file would be treated
as new.

Each job takes ``files_per_batch`` to limit micro-batch size. By default it processes the available
files and returns its table. With a trigger interval in ``every``, such as "5 minutes", it keeps running.
"""
