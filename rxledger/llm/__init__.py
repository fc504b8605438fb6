"""Preparing training text at scale: filtering, deduplication, mixing, extraction and formatting."""
