"""Jobs for the wiki change feed: operators configured with its columns, tables and thresholds."""
