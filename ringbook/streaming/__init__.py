"""Structured Streaming jobs.

Events can arrive days late, and duplicates even later, yet each must be counted exactly once. No watermark can
guarantee that, and without one the state store grows unbounded and handles each key in a single task. These jobs
keep their state in date-partitioned tables instead. Each micro-batch scans only the affected partitions and writes
only the changed rows.
"""
