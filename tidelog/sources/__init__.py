"""Readers and writers: topic dumps, text files, Avro files and sinks."""
