"""Column expressions for tokenization, network addresses, times of day, fields and binary data."""
