with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, regexp_replace(v, 'Release (\d{4})', '\1', 'g') as value
from (select collection, id, fields['System.IterationPath'] as v from cur)
where regexp_matches(v, 'Release (\d{4})')
