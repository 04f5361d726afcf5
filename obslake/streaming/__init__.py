"""Structured Streaming jobs that keep tables up to date as data arrives.

Every job returns its started query. By default it processes the available input and stops; with a trigger interval
in ``every``, such as ``"1 hour"``, it keeps running. Restarting with the same ``progress`` directory resumes from
the checkpoint.

Records may arrive days late or be delivered twice, so no job uses a watermark. Deduplication state is stored in
Parquet, partitioned by UTC hour or day, rather than in an unbounded state store. Each batch reads only the
partitions it needs.
"""
