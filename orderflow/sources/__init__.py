"""Sources and sinks for orders: databases, topics, lakes and state stores."""
