"""DataFrame transforms: each takes whole tables and answers for all keys at once."""
