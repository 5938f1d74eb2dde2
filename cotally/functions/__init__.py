"""Column expressions for tokenization, numeric parsing and UTC date arithmetic."""
