"""Summary tables for the charts, maps and reported metrics of an analysis."""
