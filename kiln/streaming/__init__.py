"""Streaming and incremental jobs: sales cleansing, trends, de-duplication,
quality counters, and key-wise merges of arriving customer, product and
sales batches.

Every job keeps its progress in a Structured Streaming checkpoint and makes
each micro-batch's writes idempotent (a batch owns the output partitions it
writes, or rewrites a full snapshot), so a restart after a failure neither
loses nor repeats rows.
"""
