"""Readers and writers: extracts, landed files, support documents, tables and the ledger."""
