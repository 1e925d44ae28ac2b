"""Sales, fulfilment and purchasing analytics for an order database, on Spark."""
