"""Readers for token shards, embedding files and the standard tables."""
