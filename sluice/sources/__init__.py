"""Readers and writers: input tables, stored tables, XML records and message topics."""
