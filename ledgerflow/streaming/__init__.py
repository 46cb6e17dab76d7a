"""Structured Streaming jobs: the student feed and receipt files arriving in a folder."""
