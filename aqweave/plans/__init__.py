"""Jobs over stored tables: record ids, validation, staging, refresh and publishing."""
