"""Multi-step jobs that write: batch ingest, detection, alert cycles and the whole monitoring cycle."""
