"""Table readers and writers: raw tables, loads, exports and the JDBC reader."""
