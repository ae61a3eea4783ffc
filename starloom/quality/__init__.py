"""Data quality audits of delivered extracts, rows dropped in staging, and rows that loads would mishandle or skip."""
