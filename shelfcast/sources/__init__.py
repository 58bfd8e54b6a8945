"""Readers and writers for the library's input and output tables and files."""
