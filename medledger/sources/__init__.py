"""Reading raw tables and files, the versioned table store, sinks and configured ingestion."""
