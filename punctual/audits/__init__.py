"""Read-only audits of the landing zone, the warehouse layers and their logs."""
