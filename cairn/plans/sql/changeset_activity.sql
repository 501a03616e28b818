with c as (select * from changesets where kind = 'changeset'
           qualify row_number() over (partition by collection, project, changeset_id order by seq) = 1)
select collection, project, strftime(timezone('UTC', created), '%Y-%m') as month, count(*) as changesets,
       count(distinct author) as authors
from c group by all
