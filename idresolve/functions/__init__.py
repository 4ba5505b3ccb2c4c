"""Column expressions and the fixed rules identifiers are recognised by."""
