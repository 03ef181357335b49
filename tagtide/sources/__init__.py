"""External I/O: readers and writers for tables, files and the web API."""
