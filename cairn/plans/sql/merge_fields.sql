with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, coalesce(fields['System.Title'], '') || ' (' || coalesce(fields['System.State'], '') || ')' as value
from cur where not coalesce(contains(fields['System.Description'], '##DONE##'), false)
