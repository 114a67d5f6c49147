"""DataFrame-to-DataFrame operators: staging, rollups, snapshot and reports."""
