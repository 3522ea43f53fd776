"""Key/value records: validation, total-order sorting and output verification."""
