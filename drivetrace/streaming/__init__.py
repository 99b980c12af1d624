"""Structured Streaming jobs.

Units upload hours or days late, and every run has its own clock, so no watermark can determine when a result is final.
These jobs therefore never drop late data. Each micro-batch is appended to a journal in per-run slices, and only the
results affected by those slices are recomputed and overwritten. State is stored as Parquet alongside the output. From
the accumulated state, a micro-batch reads only the slice manifest and the files containing the slices it needs.
"""
