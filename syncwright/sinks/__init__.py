"""Writers: versioned Parquet tables and a JDBC merge through a staging table."""
