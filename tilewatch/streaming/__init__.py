"""Structured Streaming jobs: the matcher on arrival feeds and audits on live logs."""
