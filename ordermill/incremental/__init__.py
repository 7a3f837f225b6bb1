"""Tables that are updated incrementally from new deliveries, without a full rebuild."""
