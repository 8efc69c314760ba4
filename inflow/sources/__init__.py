"""Readers and writers at the edges: tables, JDBC, topics, the lake and the capture ledger."""
