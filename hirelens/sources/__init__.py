"""Reading and writing: warehouse tables, lake CSV files, snapshots."""
