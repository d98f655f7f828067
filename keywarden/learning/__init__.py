"""Models trained on audited data to support decisions that deterministic checks cannot make."""
