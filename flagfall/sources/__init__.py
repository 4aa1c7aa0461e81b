"""Data sources and sinks: the trip feed, landing folders, the zone file, tables and the catalog."""
