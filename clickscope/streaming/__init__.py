"""Incremental and streaming jobs: batches of new clicks and messages restate state."""
