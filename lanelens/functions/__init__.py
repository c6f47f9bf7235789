"""Column expressions: roster JSON, match outcome, score and text helpers."""
