"""Multi-stage batch jobs that transform raw input into an exported table."""
