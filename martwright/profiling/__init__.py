"""Data profiling of the flat source records, ahead of dimensional modelling."""
