"""Jobs that populate and maintain the store: full reloads, incremental merges and lookups."""
