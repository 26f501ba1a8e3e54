"""Column functions. Audio functions run as Arrow-batched UDFs; the rest use built-in expressions."""
