"""Checksums and positional reads for binary data stored as files or as a table of blocks."""
