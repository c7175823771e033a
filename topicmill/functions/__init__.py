"""Row-wise column expressions that do not require a shuffle."""
