"""Column expressions for monetary arithmetic, text handling and derived purchase features."""
