"""Structured Streaming jobs.

Each job stores its checkpoint and results in one output directory, and resumes from it without
losing or duplicating rows. No job sets a watermark, so late data is never dropped.

Spark's state store therefore holds only hourly or daily aggregates. It is not used for
deduplication: that state would grow with every row, and all duplicates of a row would be shuffled
to one task. Instead, each micro-batch is deduplicated and then checked against its target table.
"""
