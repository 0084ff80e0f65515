"""Writers: named datasets, partition-replacing exports and keyed merges."""
