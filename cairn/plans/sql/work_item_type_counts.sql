with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, project, coalesce(fields['System.WorkItemType'], 'N/A') as type, count(distinct id) as count
from cur group by all
