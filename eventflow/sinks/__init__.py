"""Writers: text part files, key-value hashes, message queues, JDBC tables and idempotent tables."""
