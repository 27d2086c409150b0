"""Batch jobs. Each reads its sources, chains operators and writes its outputs."""
