"""Structured Streaming jobs that ingest files from landing folders.

Every job returns its running query. With a trigger interval in ``every`` (such as "1 minute") it
keeps running; otherwise it processes the available files and stops, which suits scheduled runs.
Either way it resumes from its ``checkpoint`` with exactly-once semantics. Each checkpoint is tied
to one output.

All job state is stored in the output tables. There is no watermark, so files may arrive out of
order and arbitrarily late.
"""
