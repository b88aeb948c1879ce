"""Readers and writers: tables, files, JDBC databases, the catalog and typed schemas."""
