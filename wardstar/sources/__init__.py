"""Table sources and sinks: directories, versioned stores, catalogs and JDBC."""
