"""Runtime helpers for skew handling and fault tolerance on a cluster."""
