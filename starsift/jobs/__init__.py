"""Batch jobs that write output: reports, loads, merges, refreshes, backfills and exports."""
