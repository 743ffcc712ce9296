"""The relational shop database: constraints, idempotent seeding, reports, backups and the customer index."""
