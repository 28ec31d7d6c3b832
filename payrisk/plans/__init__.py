"""Multi-step batch jobs that write tables and keep restart state."""
