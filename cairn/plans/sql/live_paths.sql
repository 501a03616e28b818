with c as (select collection, path, max(changeset_id) as version from changes group by all
           having bool_and(change_type <> 'delete'))
select a.collection, a.path, a.version from c a
where not exists (select 1 from c b where b.collection = a.collection and starts_with(b.path, a.path || '/'))
