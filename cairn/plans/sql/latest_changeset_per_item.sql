with l as (select collection, path, max(changeset_id) as changeset_id from changes group by all),
cs as (select * from changesets where kind = 'changeset' qualify row_number() over (partition by collection, changeset_id order by seq) = 1)
select l.collection, l.path, l.changeset_id, cs.author, cs.created, coalesce(cs.comment, 'No comment') as comment
from l left join cs using (collection, changeset_id)
