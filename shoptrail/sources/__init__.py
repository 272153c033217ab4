"""I/O for input tables, log files, message topics, stored tables and scratch space."""
