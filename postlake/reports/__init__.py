"""Read-only analyses of the posts table, the labels table and the image archive."""
