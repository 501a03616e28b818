"""Readers and writers: landed tables, manifests, API pages, snapshot folders,
staging tables, reports and changeset documents."""
