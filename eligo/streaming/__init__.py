"""Structured Streaming jobs: file landing, silver upserts from bronze, and
incremental star-schema loads.  Each keeps its progress in a checkpoint per
feed so a restart resumes after the last committed batch."""
