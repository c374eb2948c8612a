"""Multi-step jobs that write tables: loading, incremental merges and mart refreshes."""
