with s as (select * from changesets where kind = 'shelveset'
           qualify row_number() over (partition by collection, shelveset_id order by seq) = 1),
p as (select distinct collection, project from projects where side = 'source')
select s.collection, p.project, s.shelveset_id, split_part(s.shelveset_id, ';', 1) as name,
       case when strpos(s.shelveset_id, ';') > 0 then substr(s.shelveset_id, strpos(s.shelveset_id, ';') + 1)
            else '' end as owner_id,
       s.author, s.created, coalesce(s.comment, 'No comment') as comment
from s join p using (collection)
