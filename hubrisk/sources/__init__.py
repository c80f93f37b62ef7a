"""Reading monthly extracts and reading/writing the stored layers."""
