"""Writers: partitioned tables and landed page files."""
