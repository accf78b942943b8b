"""Sources, sinks and storage layout: change streams, tables, CSV loads and key checks."""
