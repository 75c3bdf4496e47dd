"""Column expressions shared by the operators (JSON handling, hashing, summaries)."""
