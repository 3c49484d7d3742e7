"""Structured Streaming jobs that incrementally update stored tables and resume from checkpoints.

No job sets a watermark: members log meals weeks late, and late entries must not be dropped.
"""
