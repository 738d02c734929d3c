"""Collections jobs: overdue loans, promises to pay and payment detection."""
