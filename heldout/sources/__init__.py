"""Readers and writers: text corpora, key/value record files and stage tables."""
