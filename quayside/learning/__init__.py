"""Statistical models of unit values, package counts, volumes and exporters."""
