"""Column expressions. Each takes and returns a ``Column`` and stays inside whole-stage code generation."""
