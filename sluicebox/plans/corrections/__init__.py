"""Updates to stored data: corrections, backfills and reprocessing of quarantined rows."""
