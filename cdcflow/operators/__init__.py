"""DataFrame -> DataFrame operators: decode, fold, upsert, search, windows, capture."""
