"""Writers: partitioned JSON, single-file CSV, text report layouts and JDBC tables."""
