"""Table-level operators shared by the reports and loads."""
