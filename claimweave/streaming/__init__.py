"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes ``(spark, source)``, processes all data that has arrived since its last run and
returns the table it maintains. Pass the same ``state_dir`` to resume with exactly-once
semantics. No watermarks are used, because a claim may arrive months late and must
still be counted.
"""
