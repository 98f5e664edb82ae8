"""Readers and writers: text files, stages, declared-schema tables, JDBC, messages."""
