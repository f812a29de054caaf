"""Write tables and reports in atomic loads."""
