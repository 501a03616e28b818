with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select distinct collection, id, r.url as url, r.name as name, r.size as size,
       case when r.size is null then 'unknown' when r.size <= 480000000 then 'copy' else 'too_large' end as action
from (select collection, id, unnest(relations) as r from cur) where r.rel = 'AttachedFile'
