"""Jobs that read a source, write to an output directory and return the written data as a DataFrame.

Streaming jobs store their checkpoint and state in the output directory, so they resume when rerun. Batch jobs
overwrite their previous output. Each job is available as a ``python -m tidegate`` command.
"""
