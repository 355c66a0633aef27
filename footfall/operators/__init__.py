"""DataFrame -> DataFrame operators: decode, count, pick winners, encode."""
