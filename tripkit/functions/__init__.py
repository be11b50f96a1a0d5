"""Column expressions shared by the jobs: calendar parts, code labels, text and line parsing."""
