"""DataFrame -> DataFrame operators: offsets, upserts, Bloom filters, membership outcomes,
store-call reports, log and install statistics."""
