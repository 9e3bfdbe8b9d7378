"""DataFrame transformations on records, messages, offsets and benchmark logs."""
