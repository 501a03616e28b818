with n as (select collection, path, changeset_id, change_type from changes qualify row_number() over (partition by collection, path order by changeset_id desc, seq) = 1)
select collection, path, changeset_id as version, change_type from n
where not exists (select 1 from changes d where d.collection = n.collection and d.path = n.path
                  and d.change_type = 'delete')
