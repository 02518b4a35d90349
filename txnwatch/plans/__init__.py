"""Whole jobs: each takes ``(spark, data_dir)``, reads the stored tables under
``data_dir`` and returns its result as a DataFrame. Jobs whose purpose is to
write (warehouse, sinks, report files) write under a fresh run folder in the
cluster's checkpoint folder and return what they wrote, read back. Every
job sets the session time zone to UTC, the zone all instants are kept in."""
