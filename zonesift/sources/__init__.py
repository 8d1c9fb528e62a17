"""Sources and sinks: feed files, archives, Arrow streams, Parquet tables, JDBC and scratch space."""
