"""DataFrame → DataFrame operators: keys, duplicates, copies, removal, checks, schemas, profiles."""
