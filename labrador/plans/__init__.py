"""Composed runs and the named jobs that read a folder of working tables."""
