"""Jobs that read, transform and write: ingest, migrate, insert, export."""
