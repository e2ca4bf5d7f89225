"""Sources: the change feed (Kafka or a Kafka-shaped Parquet stand-in), staged
text, JSON lines, warehouse tables and the table specs."""
