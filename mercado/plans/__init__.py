"""End-to-end jobs that read a folder of raw tables and return or write results."""
