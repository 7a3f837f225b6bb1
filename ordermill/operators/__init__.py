"""Generic, skew-tolerant DataFrame operators with no order-specific logic."""
