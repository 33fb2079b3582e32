"""Where rows come from and go to: Parquet folders, atomic publication and the catalog."""
