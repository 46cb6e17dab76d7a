"""Sources: extract tables and text files, broker topics and JDBC tables."""
