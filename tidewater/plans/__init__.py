"""End-to-end batch jobs that chain readers, operators and table loads."""
