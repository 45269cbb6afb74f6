"""Column expressions and small vectorised helpers that run on executors."""
