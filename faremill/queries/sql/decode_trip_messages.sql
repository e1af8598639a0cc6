SELECT * EXCLUDE (payload, doc) FROM $decoded_messages
