"""Readers and writers of the door and statistics topics and stored tables."""
