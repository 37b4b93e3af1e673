"""Input sources: a Kafka cluster, a message archive or a folder of tables."""
