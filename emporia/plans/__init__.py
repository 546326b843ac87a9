"""End-to-end jobs that read a folder of source tables and return a result."""
