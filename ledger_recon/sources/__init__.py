"""Readers: the feed tables, delivered CSV lines and JSON documents."""
