"""Column expressions: text splitting, JSON rendering, time and URL helpers.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""
