"""Sources and sinks: landed CSV files, CSV exports, versioned tables and upserts."""
