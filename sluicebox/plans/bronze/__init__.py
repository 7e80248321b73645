"""The bronze layer: landed events and wiki snapshots, stored in raw form."""
