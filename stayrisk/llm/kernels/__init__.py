"""Kernels that run inside Spark tasks, processing one Arrow batch, block or file at a time."""
