"""Structured Streaming versions of the jobs. All retain late-arriving rows and resume after a restart."""
