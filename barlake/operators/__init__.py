"""DataFrame operators: staging, universe, signals, marts, history, ingest, quality, audits, digest."""
