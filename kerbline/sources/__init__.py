"""Readers and writers for the bronze layer, GTFS files and the lake's Parquet tables."""
