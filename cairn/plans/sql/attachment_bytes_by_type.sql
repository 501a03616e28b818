with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
a as (select distinct on (collection, id, r.url) collection, project, id, r.url as url, r.name as name, r.size as size
      from (select collection, project, id, unnest(relations) as r from cur) where r.rel = 'AttachedFile')
select collection, project,
       case when strpos(name, '.') > 0 then lower(regexp_extract(name, '[^.]*$')) else '' end as extension,
       count(*) as attachments, cast(coalesce(sum(size), 0) as bigint) as bytes
from a group by all
