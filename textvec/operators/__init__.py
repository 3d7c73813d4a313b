"""DataFrame operators: row filters and quarantine, deduplication, batched
model inference, k-nearest-neighbour search, the inverted-file index and
vector collections."""
