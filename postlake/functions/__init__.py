"""Column expressions that perform no I/O, shared by batch and streaming jobs."""
