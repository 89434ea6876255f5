"""Feed readers, landing listings and warehouse storage."""
