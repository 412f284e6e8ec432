"""DataFrame operators: the analyses, listing views, checks, conversion and estimates."""
