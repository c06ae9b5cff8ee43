"""Table-level operators over DataFrames: stocks, indexes, history, keys and audits."""
