"""Writers: Parquet tables, keyed partition upserts and text exports."""
