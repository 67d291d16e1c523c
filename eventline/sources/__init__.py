"""Readers and writers: tables, the message bus, raw landing files, sinks."""
