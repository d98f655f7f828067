"""End-to-end workflows that combine operators across tables and publish the results."""
