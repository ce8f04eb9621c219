"""Incremental and streaming jobs over delivery files as they arrive."""
