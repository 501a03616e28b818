with n as (select collection, path, changeset_id, change_type from changes qualify row_number() over (partition by collection, path order by changeset_id desc, seq) = 1)
select collection, path, changeset_id as version from n where change_type <> 'delete'
