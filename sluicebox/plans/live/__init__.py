"""Gold tables maintained by streaming jobs that handle late events, backfills and corrections."""
