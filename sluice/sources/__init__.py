"""Reading and writing: raw tables, CSV and JSON files, sinks and state."""
