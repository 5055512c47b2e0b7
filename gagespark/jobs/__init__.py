"""Batch jobs. Each writes tables with fixed names under the given output folder."""
