"""Structured Streaming jobs: continuous imports, a current-ratings table and
live cart recommendations.

Every stream checkpoints its progress, and every sink commit is tagged with
the query and epoch it came from, so a restart that replays an epoch writes
nothing twice.
"""
