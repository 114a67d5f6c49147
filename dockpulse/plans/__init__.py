"""Jobs that read and write tables: loading, refresh, backfill and upserts."""
