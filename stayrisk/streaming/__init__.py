"""Structured Streaming jobs that incrementally update tables as files and messages arrive.

Each job has an output directory, which also holds its checkpoint. ``catch_up`` processes all available
input and returns; ``start`` keeps running. Both resume from the checkpoint. No job uses a watermark,
because corrections must be applied no matter how late they arrive.
"""
