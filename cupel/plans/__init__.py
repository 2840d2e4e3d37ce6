"""Jobs that read sources, run operators and publish tables. All are safe to rerun after an interruption."""
