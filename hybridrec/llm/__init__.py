"""Operators that clean, deduplicate, score, pack and shard text for training language models."""
