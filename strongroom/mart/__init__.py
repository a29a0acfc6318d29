"""The reporting mart: the payment report, its yearly snapshots, and their star schema."""
