"""Batch jobs: each composes operators and writes named tables under an output folder."""
