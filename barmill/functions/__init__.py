"""Column expressions: they read one row or one window and never start a job."""
