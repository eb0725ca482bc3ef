"""End-to-end jobs: each reads its inputs, writes its tables and returns its report."""
