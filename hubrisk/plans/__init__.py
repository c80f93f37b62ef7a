"""Jobs: layer builds, the full refresh and the registered queries."""
