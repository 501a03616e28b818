select collection, path, min(changeset_id) as delete_version from changes where change_type = 'delete' group by all
