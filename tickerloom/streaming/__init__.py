"""Structured Streaming jobs that keep a store's tables up to date.

Sources can deliver late, duplicate and out-of-order rows, and late data must never be dropped.
Tables therefore track which delivery each row came from, and every micro-batch is idempotent.
A restart replays the incomplete batch and produces the same table state.
"""
