"""Column expressions shared by the operators: rounding, lenient number
parsing, week keys, collation-aware text keys and global ordering helpers."""
