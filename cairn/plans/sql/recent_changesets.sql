with c as (select collection, project, changeset_id, created from changesets where kind = 'changeset'
           qualify row_number() over (partition by collection, project, changeset_id order by seq) = 1)
select collection, project, changeset_id, "rank", created
from (select *, row_number() over (partition by collection, project order by changeset_id desc) as "rank" from c)
where "rank" <= 10000
