"""Readers, validators and quarantines for count shards, text lines, text files and the delivery log."""
