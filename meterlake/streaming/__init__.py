"""Structured Streaming jobs that update tables incrementally as files arrive.

They reuse the batch transformations and converge to the same results. None uses a watermark: trips can arrive
months late, and a single bad timestamp in a future year would advance the watermark past all valid trips.
"""
