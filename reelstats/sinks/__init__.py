"""Writers with the guarantees the jobs need: atomic replacement, exactly-once
accumulation and keyed upserts, on plain Parquet folders."""
