SELECT code, errors FROM logged_error_counts
