with c as (select *, list_contains(list_transform(string_split(change_type, ','), lambda x: trim(x)), 'delete') as gone from changes
           qualify row_number() over (partition by collection, changeset_id, path order by seq) = 1),
e as (select *, coalesce(not lag(gone) over (partition by collection, path order by changeset_id), false) as there from c),
k as (select collection, changeset_id, path, case when gone then 'delete' when there then 'edit' else 'add' end as change
      from e where there or not gone),
h as (select * from changesets where kind = 'changeset' qualify row_number() over (partition by collection, changeset_id order by seq) = 1)
select k.collection, k.changeset_id, path, dense_rank() over (partition by k.collection order by k.changeset_id) as target_changeset, change,
       author, created, coalesce(comment, 'Migrated from source TFVC') as comment
from k left join h on h.collection = k.collection and h.changeset_id = k.changeset_id
