"""Batch jobs that write to the books. Each is safe to rerun, and a failed job changes nothing."""
