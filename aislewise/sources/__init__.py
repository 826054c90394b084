"""Readers that load files, tables and streams into the schemas the operators expect."""
