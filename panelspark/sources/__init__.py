"""Raw data readers and the warehouse that jobs publish to."""
