"""Readers and writers: topics, envelopes, tables and the XML export stage."""
